-- uses: scored_payments
WITH RECURSIVE links AS (
    SELECT unnest([sender_id, receiver_id]) AS account_id, unnest([receiver_id, sender_id]) AS other,
           unnest([true, false]) AS sent
    FROM scored_payments WHERE hostile AND sender_id <> receiver_id
), reached(account_id, origin) AS (
    SELECT account_id, account_id FROM links GROUP BY account_id HAVING account_id < min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (account_id) WHERE origin < other
), members AS (
    SELECT account_id, min(origin) AS network_id FROM reached GROUP BY account_id
)
SELECT account_id, network_id, count(*) OVER (PARTITION BY network_id) AS network_accounts,
       count(*) FILTER (sent) AS hostile_sent, count(*) FILTER (NOT sent) AS hostile_received
FROM members JOIN links USING (account_id)
GROUP BY account_id, network_id
