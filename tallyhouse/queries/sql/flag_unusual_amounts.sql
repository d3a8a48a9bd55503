WITH centred AS (
    SELECT book_id, account, commodity, xtn_date, note, amount,
           quantile_disc(amount, 0.5) OVER (PARTITION BY book_id, account, commodity) AS typical
    FROM postings
    WHERE amount > 0 AND contains(account, 'Expenses')
    QUALIFY count(*) OVER (PARTITION BY book_id, account, commodity) >= 12
)
SELECT *, quantile_disc(abs(amount - typical)::DECIMAL(18, 2), 0.5) OVER (PARTITION BY book_id, account, commodity)
    AS spread
FROM centred
QUALIFY abs(amount - typical) > 10 * greatest(spread, 1)::DECIMAL(28, 2)
