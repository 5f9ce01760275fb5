-- uses: description_tokens
WITH RECURSIVE costs AS (
    SELECT word, round(1000 * ln(sum(occurrences) OVER () / occurrences)) AS cost
    FROM splitter_words WHERE occurrences >= 1
), tokens AS (
    SELECT token, count(*) AS uses, regexp_extract_all(token, '[A-Za-z]+|[^A-Za-z]+') AS parts
    FROM description_tokens WHERE length(token) > 5 GROUP BY token
), runs AS (
    SELECT token, uses, unnest(parts) AS run, generate_subscripts(parts, 1) AS place FROM tokens
), endings AS (
    SELECT run, stop, list({size: size, cost: cost}) AS pieces
    FROM (SELECT *, unnest(generate_series(1, least(stop, (SELECT max(length(word)) FROM costs)))) AS size
          FROM (SELECT DISTINCT run, unnest(generate_series(1, length(run))) AS stop
                FROM runs WHERE regexp_matches(run, '[A-Za-z]')))
    JOIN costs ON word = lower(run[stop - size + 1:stop])
    GROUP BY run, stop
), best(run, stop, prefixes) AS (
    SELECT DISTINCT run, 0, [{cost: 0::DOUBLE, size: 0::BIGINT, divided: ''}] FROM endings
    UNION ALL
    SELECT b.run, b.stop + 1, list_append(prefixes, coalesce(
               list_min([{cost: prefixes[-p.size].cost + p.cost, size: p.size,
                          divided: prefixes[-p.size].divided || ' ' || b.run[b.stop + 2 - p.size:b.stop + 1]}
                         FOR p IN pieces]),
               {cost: 'inf'::DOUBLE, size: 0::BIGINT, divided: ''}))
    FROM best b LEFT JOIN endings e ON e.run = b.run AND e.stop = b.stop + 1
    WHERE b.stop < length(b.run)
), divisions AS (
    SELECT run, trim(prefixes[-1].divided) AS divided FROM best WHERE stop = length(run) AND isfinite(prefixes[-1].cost)
)
SELECT token, string_agg(coalesce(divided, run), '' ORDER BY place) AS segmented, uses
FROM runs LEFT JOIN divisions USING (run)
GROUP BY token, uses
