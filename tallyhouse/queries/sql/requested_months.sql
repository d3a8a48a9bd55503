SELECT DISTINCT request_id, book_id,
       date_trunc('month', CASE WHEN month_text IS NULL THEN requested_at::DATE
                                WHEN regexp_full_match(month_text, '\d{4}-\d\d-\d\d') AND month_text >= '0001'
                                    THEN try_cast(month_text AS DATE) END)::DATE AS report_month
FROM report_requests
