-- The terms that every job's SQL definition may use.
WITH
requests AS (
    SELECT * EXCLUDE (octets),
           octets[1] * 16777216 + octets[2] * 65536 + octets[3] * 256 + octets[4] AS ip_num,
           DATE '1970-01-01' + floor(epoch_us(ts) / 86400e6)::INT AS day,
           floor(epoch_us(ts) / 3600e6)::BIGINT AS epoch_hour
    FROM (
        SELECT *, CASE WHEN regexp_full_match(
                           ip, '(::ffff:)?((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}'
                               || '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])')
                       THEN string_split(replace(ip, '::ffff:', ''), '.')::BIGINT[] END AS octets
        FROM lookup_requests
    )
),
addresses AS (SELECT DISTINCT ip_num FROM requests WHERE ip_num IS NOT NULL),
written_blocks AS (
    SELECT * EXCLUDE (parts), parts[1] * 16777216 + parts[2] * 65536 + parts[3] * 256 + parts[4] AS written,
           CASE WHEN parts IS NOT NULL THEN coalesce(parts[5], 32)::INT END AS prefix_len
    FROM (
        SELECT *, CASE WHEN regexp_full_match(
                           network, '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}'
                               || '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(/(3[0-2]|[12]?[0-9]))?')
                       THEN string_split_regex(network, '[./]')::BIGINT[] END AS parts
        FROM ip_blocks
    )
),
blocks AS (
    SELECT *, 1::BIGINT << (32 - prefix_len) AS size, written - written % size AS range_start,
           range_start + size - 1 AS range_end,
           format('{}.{}.{}.{}/{}', range_start >> 24, (range_start >> 16) & 255, (range_start >> 8) & 255,
                  range_start & 255, prefix_len) AS canonical_network,
           coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                    AND NOT (latitude = 0 AND longitude = 0), false) AS has_coordinates
    FROM written_blocks
),
networks AS (
    SELECT * FROM blocks WHERE size IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, canonical_network ORDER BY block_ord) = 1
),
places AS (
    SELECT * FROM geo_places WHERE geoname_id <> 0
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, geoname_id ORDER BY loc_ord) = 1
),
-- age is 1 for the current snapshot, 2 for the one before, and so on.
block_days AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
           lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date,
           row_number() OVER (ORDER BY snapshot_date DESC) AS age,
           (SELECT max(p.snapshot_date) FROM geo_places p WHERE p.snapshot_date <= d.snapshot_date) AS places_date
    FROM (SELECT DISTINCT snapshot_date FROM ip_blocks) d
),
place_days AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date DESC) AS age
    FROM (SELECT DISTINCT snapshot_date FROM geo_places)
),
current_blocks AS (SELECT * FROM blocks WHERE snapshot_date = (SELECT max(snapshot_date) FROM ip_blocks)),
current_places AS (SELECT * FROM places WHERE snapshot_date = (SELECT max(snapshot_date) FROM geo_places)),
-- The winning block of each requested address in each snapshot.
winners AS (
    SELECT ip_num, b.* FROM addresses JOIN blocks b ON ip_num BETWEEN range_start AND range_end
    QUALIFY row_number() OVER (PARTITION BY ip_num, snapshot_date ORDER BY block_ord) = 1
),
current_winners AS (SELECT * FROM winners WHERE snapshot_date = (SELECT max(snapshot_date) FROM ip_blocks)),
located AS (
    SELECT r.*, w.block_ord, w.geoname_id, w.latitude, w.longitude, w.has_coordinates, p.utc_offset_minutes,
           CASE WHEN r.ip_num IS NULL THEN 'invalid_ip' WHEN w.block_ord IS NULL THEN 'no_block'
                WHEN coalesce(w.geoname_id, 0) = 0 THEN 'no_geoname' WHEN p.loc_ord IS NULL THEN 'no_location'
                ELSE 'found' END AS lookup_status,
           if(w.geoname_id <> 0, p.continent_name, 'not found') AS continent_name,
           if(w.geoname_id <> 0, p.country_name, 'not found') AS country_name,
           if(w.geoname_id <> 0, p.subdivision_1_name, 'not found') AS subdivision_1_name,
           if(w.geoname_id <> 0, p.city_name, 'not found') AS city_name
    FROM requests r
    LEFT JOIN current_winners w ON w.ip_num = r.ip_num
    LEFT JOIN current_places p ON p.geoname_id = w.geoname_id
),
found AS (SELECT * FROM located WHERE lookup_status = 'found'),
mapped AS (SELECT * FROM located WHERE has_coordinates),
-- The address space cut wherever any block of any snapshot begins or ends, and each piece's winner per snapshot.
pieces AS (
    SELECT cut AS piece_start, lead(cut) OVER (ORDER BY cut) - 1 AS piece_end, piece_end - cut + 1 AS piece_size
    FROM (SELECT unnest([range_start, range_end + 1]) AS cut FROM networks UNION SELECT 0 UNION SELECT 4294967296)
    QUALIFY piece_end IS NOT NULL
),
won_pieces AS (
    SELECT pieces.*, snapshot_date, block_ord, nullif(geoname_id, 0) AS geoname_id
    FROM pieces JOIN networks ON piece_start BETWEEN range_start AND range_end
    QUALIFY row_number() OVER (PARTITION BY piece_start, snapshot_date ORDER BY block_ord) = 1
),
current_pieces AS (SELECT * FROM won_pieces WHERE snapshot_date = (SELECT max(snapshot_date) FROM ip_blocks))
