SELECT plan, country, count(*) AS records, count(DISTINCT nullif(family_id, '')) AS families,
    count(DISTINCT nullif(member_id, '')) AS members
FROM loaded GROUP BY ALL
