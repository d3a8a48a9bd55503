SELECT *, CASE WHEN amount IS NOT NULL THEN 'fixed' WHEN coalesce(low, high, peak) IS NOT NULL THEN 'ranged'
               ELSE 'blank' END AS sort
FROM (SELECT rule_id, (generate_subscripts(legs, 1) - 1)::INT AS posting_idx, unnest(legs, recursive := true)
      FROM schedule_rules)
