-- uses: rule_legs, validate_schedule_rules
-- Every leg of the recurring rules on every due day up to July 2012, with its weight and mean.
WITH means AS (
    SELECT rule_id, account,
           if(sort = 'ranged', (low + high + coalesce(peak, (low + high) / 2)) / 3, amount::DOUBLE) AS own,
           coalesce(own, -sum(own) OVER (PARTITION BY rule_id)) AS mean
    FROM rule_legs JOIN validate_schedule_rules USING (rule_id)
    WHERE usable
), due AS (
    SELECT rule_id, book_id, day::DATE AS due_date, least(coalesce(probability, 1), 1) AS weight
    FROM schedule_rules, generate_series(DATE '2008-01-01', DATE '2012-07-31', INTERVAL 1 DAY) AS days(day)
    WHERE once IS NOT TRUE AND coalesce(probability, 1) > 0
      AND due_date BETWEEN coalesce(start_date, due_date) AND coalesce(end_date, due_date)
      AND (list_contains(month_days, day(due_date))
           OR day_is_list IS NOT TRUE AND list_contains(dows, isodow(due_date) - 1))
)
SELECT book_id, due_date, date_trunc('month', due_date)::DATE AS xtn_month, account, weight, mean
FROM due JOIN means USING (rule_id)
