-- uses: checked_uploads
WITH headers AS (
    SELECT file_name, regexp_replace(max(record) FILTER (record_no = 0), '^\x{FEFF}', '') || ',' AS body,
           [trim(f, '"') FOR f IN regexp_extract_all(body, '("([^"]|"")*"|[^",\r\n]*),', 1)
            IF regexp_full_match(f, '"?(tx_description|sender_id|receiver_id|tx_date|amount)"?')] AS required
    FROM upload_records GROUP BY file_name
)
SELECT file_name,
       coalesce(regexp_full_match(body, '(("([^"]|"")*"|[^",\r\n]*),)+')
                AND list_sort(required) = ['amount', 'receiver_id', 'sender_id', 'tx_date', 'tx_description'],
                false) AS header_valid,
       count(record_no) AS data_records, count(record_no) - count(reason) AS accepted, count(reason) AS rejected,
       min(tx_date) FILTER (reason IS NULL) AS first_tx_date, max(tx_date) FILTER (reason IS NULL) AS last_tx_date
FROM headers LEFT JOIN checked_uploads USING (file_name)
GROUP BY file_name, body, required
