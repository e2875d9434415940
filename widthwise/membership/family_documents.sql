SELECT family_id, min(member_id) FILTER (relationship = '1') AS subscriber_id,
    first(address1 ORDER BY member_id) FILTER (relationship = '1') AS address1,
    list(member_id ORDER BY member_id) AS member_ids,
    list(coalesce(relationship, '') ORDER BY member_id) AS relationships,
    coalesce(list(DISTINCT plan ORDER BY plan) FILTER (plan != ''), []) AS plans
FROM year_end_members WHERE family_id != '' GROUP BY family_id
