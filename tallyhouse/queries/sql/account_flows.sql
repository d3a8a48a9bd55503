-- uses: infer_elided_amounts
WITH receivers AS (
    SELECT *, amount::DOUBLE / (sum(amount) OVER (PARTITION BY txn_id, commodity))::DOUBLE AS share
    FROM infer_elided_amounts
    WHERE amount > 0
)
SELECT senders.book_id, senders.commodity, senders.account AS from_account, receivers.account AS to_account,
       sum(-senders.amount::DOUBLE * share) AS amount, count(DISTINCT senders.txn_id) AS entry_count
FROM infer_elided_amounts AS senders JOIN receivers
    ON senders.txn_id = receivers.txn_id AND senders.commodity IS NOT DISTINCT FROM receivers.commodity
WHERE senders.amount < 0
GROUP BY ALL
