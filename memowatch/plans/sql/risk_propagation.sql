-- uses: prepare_payments, verdicts
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([sender_id, receiver_id]) AS account_id, unnest([receiver_id, sender_id]) AS other
    FROM prepare_payments WHERE sender_id <> receiver_id
), accounts AS (
    SELECT *, if(confirmed_sender, 1 / count(*) FILTER (confirmed_sender) OVER (), 0) AS start
    FROM (SELECT account_id, count(*) AS neighbours,
                 account_id IN (SELECT sender_id FROM verdicts WHERE label = 1) AS confirmed_sender
          FROM links GROUP BY account_id)
), walk(step, account_id, neighbours, proximity) AS (
    SELECT 0, account_id, neighbours, start FROM accounts
    UNION ALL
    SELECT step + 1, a.account_id, a.neighbours, 0.15 * start + 0.85 * sum(proximity / w.neighbours)
    FROM walk w JOIN links USING (account_id) JOIN accounts a ON a.account_id = other
    WHERE step < 10
    GROUP BY step, a.account_id, a.neighbours, start
)
SELECT account_id, a.neighbours, confirmed_sender, proximity FROM walk JOIN accounts a USING (account_id) WHERE step = 10
