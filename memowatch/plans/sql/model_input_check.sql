-- uses: feature_values
WITH offers AS (
    SELECT lag, list(DISTINCT feature) AS offered
    FROM (SELECT DISTINCT feature, back FROM feature_values) JOIN (VALUES (0), (2)) l(lag) ON coalesce(back, 0) <= lag
    GROUP BY lag
), models AS (
    SELECT model_name, [f FOR f IN list(feature) IF f <> '<bias>'] AS named, unnest([0, 2]) AS lag
    FROM model_weights GROUP BY model_name
)
SELECT model_name, lag, len(named) AS inputs,
       list_sort([f FOR f IN named IF NOT list_contains(offered, f)]) AS missing_features,
       len([f FOR f IN offered IF NOT list_contains(named, f)]) AS unused_features, len(missing_features) = 0 AS usable
FROM models JOIN offers USING (lag)
