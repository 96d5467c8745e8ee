SELECT block_ord, 'raw/ipv4/' || strftime(snapshot_date, '%Y/%m/%d') AS folder, snapshot_date,
       nullif(network, 'null') AS network, geoname_id, nullif(postal_code, 'null') AS postal_code, latitude, longitude
FROM ip_blocks
