-- uses: checked_uploads
SELECT file_name, record_no, reason, record FROM checked_uploads WHERE reason IS NOT NULL
