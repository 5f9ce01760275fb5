-- uses: class_sums
SELECT txn_id, if(max(total) > 0, first(class_name ORDER BY total DESC, class_name), 'neutral') AS emotion,
       (emotion = 'anger')::INT AS anger, (emotion = 'fear')::INT AS fear, (emotion = 'joy')::INT AS joy,
       (emotion = 'love')::INT AS love, (emotion = 'neutral')::INT AS neutral,
       (emotion = 'sadness')::INT AS sadness, (emotion = 'surprise')::INT AS surprise
FROM class_sums
WHERE class_name IN ('anger', 'fear', 'joy', 'love', 'neutral', 'sadness', 'surprise')
GROUP BY txn_id
