SELECT * EXCLUDE (kafka_timestamp, timestamp, device, geo),
    year(event_ts)::INT AS year, month(event_ts)::INT AS month, day(event_ts)::INT AS day,
    hour(event_ts)::INT AS hour,
    device.device_type, device.os, device.browser, geo.country, geo.country_code, geo.city
FROM activity_rows
