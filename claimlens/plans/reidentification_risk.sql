-- Groups of members that share provider, month of service and employer, by size.
WITH l AS (SELECT hash_membership_no AS member, provider_name AS p, date_trunc('month', service_date) AS m, group_name AS g
           FROM cleaned WHERE hash_membership_no <> 'unknown' AND provider_name IS NOT NULL AND service_date IS NOT NULL),
c AS (SELECT p, m, g, count(DISTINCT member) AS group_size, count(*) AS lines FROM l GROUP BY ALL),
k AS (SELECT group_size, count(DISTINCT member) AS members
      FROM l JOIN c ON l.p = c.p AND l.m = c.m AND l.g IS NOT DISTINCT FROM c.g GROUP BY group_size)
SELECT group_size, count(*) AS groups, CAST(sum(lines) AS BIGINT) AS lines, any_value(members) AS members
FROM c JOIN k USING (group_size) GROUP BY group_size
