-- uses: emotion_rates
WITH shifted AS (
    SELECT {sender_id: sender_id, receiver_id: receiver_id, year_month: year_month, joy_max: joy_max} AS kept,
           COLUMNS(*) - min(COLUMNS(*)) OVER ()
    FROM emotion_rates
), scaled AS (
    SELECT kept, if(max(COLUMNS(* EXCLUDE (kept))) OVER () < 1e-12, 0,
                    COLUMNS(* EXCLUDE (kept)) / max(COLUMNS(* EXCLUDE (kept))) OVER ())
    FROM shifted
)
SELECT * EXCLUDE (kept) REPLACE (kept.sender_id AS sender_id, kept.receiver_id AS receiver_id,
                                 kept.year_month AS year_month, kept.joy_max AS joy_max)
FROM scaled
