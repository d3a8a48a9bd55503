-- uses: exported_postings, valid_exports
SELECT book_id, date_trunc('month', xtn_date)::DATE AS xtn_month, {rewritten_account} AS account, commodity, export_id,
       sum(amount)::DECIMAL(28, 2) AS amount, count(*) AS posting_count
FROM exported_postings JOIN valid_exports USING (export_id)
WHERE in_force
GROUP BY ALL
