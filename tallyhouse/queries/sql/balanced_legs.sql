-- uses: entry_versions
WITH legs AS (
    SELECT edited, txn_id, (generate_subscripts(legs, 1) - 1)::INT AS posting_idx, book_id, xtn_date, payee AS note,
           unnest(legs, recursive := true)
    FROM entry_versions
), units AS (
    SELECT edited, txn_id, commodity, sum(amount) AS net FROM legs WHERE amount IS NOT NULL GROUP BY ALL
), entries AS (
    SELECT edited, txn_id, count(*) AS unit_count, bool_and(net = 0) AS balances, min(commodity) AS unit,
           -sum(net) AS missing
    FROM units
    GROUP BY ALL
)
SELECT edited, txn_id, posting_idx, book_id, xtn_date, note, account,
       if(legs.amount IS NULL, unit, legs.commodity) AS commodity,
       coalesce(legs.amount, missing)::DECIMAL(28, 2) AS amount, legs.amount IS NULL AS inferred
FROM legs JOIN entries USING (edited, txn_id)
QUALIFY CASE count(*) FILTER (legs.amount IS NULL) OVER (PARTITION BY edited, txn_id)
            WHEN 0 THEN balances WHEN 1 THEN unit_count = 1 END
