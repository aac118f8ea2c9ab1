-- uses: winning_rows
SELECT * EXCLUDE (source_rank, ingest_seq) FROM winning_rows
