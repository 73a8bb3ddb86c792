"""The star schema: typed dimensions, facts and daily summaries, and the jobs that load them."""
