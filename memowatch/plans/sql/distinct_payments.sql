-- Each payment once, with its amount read and a null description as ''.
SELECT DISTINCT txn_id, coalesce(tx_description, '') AS tx_description, sender_id, receiver_id, tx_date, posted_at,
       CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(bare AS DOUBLE)) THEN try_cast(bare AS DOUBLE) END AS amount
FROM (SELECT *, trim(replace(amount, ',', ''), ' ') AS bare FROM payments)
