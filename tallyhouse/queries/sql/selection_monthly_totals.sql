WITH kept AS (
    SELECT selection_name, used.*
    FROM (SELECT DISTINCT account, commodity FROM postings) AS used, account_selections AS saved
    WHERE len([text FOR text IN includes IF contains(account, text) OR ignore_case AND contains(
              translate(account, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))]) > 0
      AND len([text FOR text IN coalesce(excludes, []) IF contains(account, text)]) = 0
      AND NOT (coalesce(drop_virtual, false) AND account LIKE '%[%]%')
      AND (saved.commodity IS NULL OR saved.commodity = used.commodity)
)
SELECT selection_name, book_id, date_trunc('month', xtn_date)::DATE AS xtn_month,
       sum(postings.amount)::DECIMAL(28, 2) AS amount, count(*) AS posting_count,
       (sum(sum(postings.amount)) OVER (PARTITION BY selection_name, book_id ORDER BY xtn_month))::DECIMAL(28, 2)
           AS running_total
FROM postings JOIN kept ON postings.account = kept.account AND postings.commodity IS NOT DISTINCT FROM kept.commodity
WHERE xtn_date IS NOT NULL AND postings.amount IS NOT NULL
GROUP BY selection_name, book_id, xtn_month
