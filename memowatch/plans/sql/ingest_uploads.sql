-- uses: checked_uploads
SELECT file_name, record_no, tx_description, sender_id, receiver_id, tx_date, amount
FROM checked_uploads WHERE reason IS NULL
