-- uses: expected_legs, net_worth_by_month
WITH flows AS (
    SELECT book_id, xtn_month, sum(greatest(weight * mean, 0)) AS gained, sum(least(weight * mean, 0)) AS lost
    FROM (SELECT * REPLACE ({rewritten_account} AS account) FROM expected_legs)
    WHERE due_date >= DATE '2011-08-01' AND regexp_matches(account, 'Assets|Liabilities')
      AND NOT regexp_matches(account, '(?s)401K|WePay|Schwab|Vanguard|\[.*\]')
    GROUP BY ALL
), grid AS (
    SELECT book_id, month::DATE AS xtn_month,
           coalesce(arg_max(total, net_worth_by_month.xtn_month), 0)::DECIMAL(28, 2) AS opening
    FROM (SELECT book_id FROM postings UNION SELECT book_id FROM schedule_rules)
    LEFT JOIN net_worth_by_month USING (book_id),
         generate_series(DATE '2011-08-01', DATE '2012-07-01', INTERVAL 1 MONTH) AS months(month)
    GROUP BY book_id, month
)
SELECT grid.*, coalesce(sum(gained), 0) AS inflow, coalesce(sum(lost), 0) AS outflow,
       opening::DOUBLE + inflow + outflow AS forecast
FROM grid LEFT JOIN flows ON flows.book_id = grid.book_id AND flows.xtn_month <= grid.xtn_month
GROUP BY grid.book_id, grid.xtn_month, opening
