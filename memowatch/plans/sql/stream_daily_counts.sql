-- uses: daily_counts
SELECT * FROM daily_counts
