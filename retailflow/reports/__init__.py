"""Business reports. Each takes today's date as a parameter and reads only its own date range."""
