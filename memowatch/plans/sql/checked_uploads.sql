WITH parsed AS (
    SELECT file_name, record_no, record,
           CASE WHEN regexp_full_match(body, '(("([^"]|"")*"|[^",\r\n]*),)+') THEN
               [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all(body, '("([^"]|"")*"|[^",\r\n]*),', 1)] END AS fields
    FROM (SELECT *, if(record_no = 0, regexp_replace(record, '^\x{FEFF}', ''), record) || ',' AS body
          FROM upload_records)
), named AS (
    SELECT d.*, h.fields AS names,
           d.fields[list_position(names, 'tx_description')] AS tx_description,
           d.fields[list_position(names, 'sender_id')] AS sender,
           d.fields[list_position(names, 'receiver_id')] AS receiver,
           d.fields[list_position(names, 'tx_date')] AS moment,
           trim(replace(d.fields[list_position(names, 'amount')], ',', ''), ' ') AS bare
    FROM parsed d LEFT JOIN parsed h ON h.file_name = d.file_name AND h.record_no = 0
    WHERE d.record_no <> 0
)
SELECT file_name, record_no, record, tx_description,
       coalesce(list_sort([n FOR n IN names IF n IN ('tx_description', 'sender_id', 'receiver_id', 'tx_date', 'amount')])
                    = ['amount', 'receiver_id', 'sender_id', 'tx_date', 'tx_description'], false) AS header_valid,
       CASE WHEN regexp_full_match(sender, '-?[0-9]+') THEN try_cast(sender AS BIGINT) END AS sender_id,
       CASE WHEN regexp_full_match(receiver, '-?[0-9]+') THEN try_cast(receiver AS BIGINT) END AS receiver_id,
       CASE WHEN regexp_full_match(moment, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
             AND moment NOT LIKE '0000%' THEN try_cast(moment AS TIMESTAMP) END AS tx_date,
       CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(bare AS DOUBLE)) THEN try_cast(bare AS DOUBLE) END AS amount,
       CASE WHEN NOT header_valid THEN 'bad_header'
            WHEN fields IS NULL OR len(fields) <> len(names) THEN 'malformed'
            WHEN sender_id IS NULL OR receiver_id IS NULL THEN 'bad_party'
            WHEN tx_date IS NULL THEN 'bad_date' END AS reason
FROM named
