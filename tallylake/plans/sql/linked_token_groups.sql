WITH RECURSIVE uses AS (SELECT DISTINCT id, device_id FROM submissions WHERE id IS NOT NULL),
reached AS (
    SELECT DISTINCT id, id AS origin FROM uses
    UNION
    SELECT there.id, origin
    FROM reached JOIN uses AS here USING (id) JOIN uses AS there USING (device_id)
    WHERE origin < there.id
),
members AS (SELECT id, min(origin) AS group_id FROM reached GROUP BY id),
sizes AS (
    SELECT group_id, count(DISTINCT id) AS group_size, count(DISTINCT device_id) AS devices
    FROM members JOIN uses USING (id)
    GROUP BY group_id
)
SELECT id, group_id, group_size, devices FROM members JOIN sizes USING (group_id)
