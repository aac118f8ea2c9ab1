-- uses: winning_rows
SELECT * FROM winning_rows
