-- uses: rule_legs
WITH counted AS (
    SELECT rule_id, count(*) FILTER (sort = 'blank') AS blanks, count(*) FILTER (sort = 'ranged') AS ranges,
           sum(amount) AS fixed_sum, bool_or(account IS NULL) AS lacks_account,
           bool_or(sort = 'ranged' AND NOT coalesce(
               abs(low) < 1e12 AND abs(high) < 1e12
               AND (peak IS NULL OR peak BETWEEN low AND high OR peak BETWEEN high AND low), false)) AS bad_range
    FROM rule_legs
    GROUP BY rule_id
    HAVING blanks < count(*)
), faults AS (
    SELECT *, CASE WHEN coalesce(len(payees), 0) = 0 OR list_count(payees) < len(payees) THEN 'no_payee'
                   WHEN blanks IS NULL THEN 'no_amount'
                   WHEN lacks_account THEN 'no_account'
                   WHEN isnan(probability) OR bad_range THEN 'bad_number'
                   WHEN blanks > 1 THEN 'many_blanks'
                   WHEN blanks = 0 AND (ranges > 0 OR fixed_sum <> 0) THEN 'unbalanced' END AS fault
    FROM schedule_rules LEFT JOIN counted USING (rule_id)
)
SELECT rule_id, book_id, fault IS NULL AS usable, fault FROM faults
