-- Valid delivered CSV lines as typed price rows.
WITH s AS (SELECT file, line_no, line, regexp_replace(line, '\r$', '') AS text FROM price_lines),
f AS (SELECT *, list_transform(string_split(text, ','), lambda x: trim(x, ' ')) AS fl FROM s
      WHERE trim(text, ' ') <> 'ticker,open,close,adj_close,low,high,volume,date'),
t AS (SELECT file, line_no, line, text, fl, len(fl) AS nf, fl[1] AS ticker,
             CASE WHEN regexp_full_match(fl[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fl[2] AS DOUBLE) END AS open,
             CASE WHEN regexp_full_match(fl[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fl[3] AS DOUBLE) END AS close,
             CASE WHEN regexp_full_match(fl[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fl[4] AS DOUBLE) END AS adj_close,
             CASE WHEN regexp_full_match(fl[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fl[5] AS DOUBLE) END AS low,
             CASE WHEN regexp_full_match(fl[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fl[6] AS DOUBLE) END AS high,
             CASE WHEN regexp_full_match(fl[7], '[+-]?[0-9]+') THEN TRY_CAST(fl[7] AS BIGINT) END AS volume,
             CASE WHEN regexp_full_match(fl[8], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fl[8] AS DATE) END AS date
      FROM f),
r AS (SELECT *, CASE WHEN trim(text, ' ') = '' THEN 'empty'
                     WHEN nf <> 8 THEN 'field_count'
                     WHEN ticker = '' THEN 'bad_ticker'
                     WHEN open IS NULL OR close IS NULL OR adj_close IS NULL OR low IS NULL
                          OR high IS NULL OR volume IS NULL THEN 'bad_number'
                     WHEN date IS NULL THEN 'bad_date' END AS reason FROM t),
valid AS (SELECT file, line_no, ticker, open, close, adj_close, low, high, volume, date
          FROM r WHERE reason IS NULL)
SELECT * FROM valid
