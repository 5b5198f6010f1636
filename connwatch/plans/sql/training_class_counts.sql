-- Parsed, usable, normal and attack training rows.
-- A line is one headerless CSV record once a single trailing carriage return
-- is removed; a token that is exactly one double-quoted run loses its quotes.
WITH nonblank AS (
  SELECT line_id, regexp_replace(line, '\r$', '') AS rec
  FROM train_lines
  WHERE length(regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) > 0
),
tokens AS (
  SELECT line_id,
         list_transform(regexp_extract_all(',' || rec, ',("[^"]*"[^,]*|[^,]*)', 1),
                        lambda t: regexp_replace(t, '^"([^"]*)"$', '\1')) AS tok
  FROM nonblank
),
typed AS (
  SELECT line_id,
    CASE WHEN regexp_full_match(regexp_replace(tok[1], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(tok[1], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS duration,
    nullif(tok[2], '') AS protocol_type,
    nullif(tok[3], '') AS service,
    nullif(tok[4], '') AS flag,
    CASE WHEN regexp_full_match(regexp_replace(tok[5], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(tok[5], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS src_bytes,
    CASE WHEN regexp_full_match(regexp_replace(tok[6], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(tok[6], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS dst_bytes,
    CASE WHEN regexp_full_match(regexp_replace(tok[7], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(tok[7], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS land,
    CASE WHEN regexp_full_match(regexp_replace(tok[8], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(tok[8], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS wrong_fragment,
    CASE WHEN regexp_full_match(regexp_replace(tok[9], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(tok[9], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS urgent,
    CASE WHEN regexp_full_match(regexp_replace(tok[10], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(tok[10], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS hot,
    CASE WHEN regexp_full_match(regexp_replace(tok[11], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(tok[11], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS num_failed_logins,
    CASE WHEN regexp_full_match(regexp_replace(tok[12], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(tok[12], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS logged_in,
    CASE WHEN regexp_full_match(regexp_replace(tok[13], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(tok[13], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS num_compromised,
    CASE WHEN regexp_full_match(regexp_replace(tok[14], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(tok[14], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS root_shell,
    CASE WHEN regexp_full_match(regexp_replace(tok[15], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(tok[15], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS su_attempted,
    CASE WHEN regexp_full_match(regexp_replace(tok[16], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(tok[16], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS num_root,
    CASE WHEN regexp_full_match(regexp_replace(tok[17], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(tok[17], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS num_file_creations,
    CASE WHEN regexp_full_match(regexp_replace(tok[18], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(tok[18], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS num_shells,
    CASE WHEN regexp_full_match(regexp_replace(tok[19], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(tok[19], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS num_access_files,
    CASE WHEN regexp_full_match(regexp_replace(tok[20], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(tok[20], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS num_outbound_cmds,
    CASE WHEN regexp_full_match(regexp_replace(tok[21], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(tok[21], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS is_host_login,
    CASE WHEN regexp_full_match(regexp_replace(tok[22], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(tok[22], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS is_guest_login,
    CASE WHEN regexp_full_match(regexp_replace(tok[23], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(tok[23], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS count,
    CASE WHEN regexp_full_match(regexp_replace(tok[24], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(tok[24], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS srv_count,
    CASE WHEN regexp_full_match(regexp_replace(tok[25], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(tok[25], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS serror_rate,
    CASE WHEN regexp_full_match(regexp_replace(tok[26], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(tok[26], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS srv_serror_rate,
    CASE WHEN regexp_full_match(regexp_replace(tok[27], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(tok[27], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS rerror_rate,
    CASE WHEN regexp_full_match(regexp_replace(tok[28], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(tok[28], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS srv_rerror_rate,
    CASE WHEN regexp_full_match(regexp_replace(tok[29], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(tok[29], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS same_srv_rate,
    CASE WHEN regexp_full_match(regexp_replace(tok[30], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(tok[30], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS diff_srv_rate,
    CASE WHEN regexp_full_match(regexp_replace(tok[31], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(tok[31], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS srv_diff_host_rate,
    CASE WHEN regexp_full_match(regexp_replace(tok[32], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(tok[32], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS dst_host_count,
    CASE WHEN regexp_full_match(regexp_replace(tok[33], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(tok[33], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS dst_host_srv_count,
    CASE WHEN regexp_full_match(regexp_replace(tok[34], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(tok[34], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS dst_host_same_srv_rate,
    CASE WHEN regexp_full_match(regexp_replace(tok[35], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(tok[35], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS dst_host_diff_srv_rate,
    CASE WHEN regexp_full_match(regexp_replace(tok[36], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(tok[36], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS dst_host_same_src_port_rate,
    CASE WHEN regexp_full_match(regexp_replace(tok[37], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(tok[37], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS dst_host_srv_diff_host_rate,
    CASE WHEN regexp_full_match(regexp_replace(tok[38], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(tok[38], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS dst_host_serror_rate,
    CASE WHEN regexp_full_match(regexp_replace(tok[39], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(tok[39], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS dst_host_srv_serror_rate,
    CASE WHEN regexp_full_match(regexp_replace(tok[40], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(tok[40], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS dst_host_rerror_rate,
    CASE WHEN regexp_full_match(regexp_replace(tok[41], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(tok[41], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS dst_host_srv_rerror_rate,
    nullif(tok[42], '') AS label_name,
    CASE WHEN regexp_full_match(regexp_replace(tok[43], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(tok[43], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS difficulty
  FROM tokens
)
, labelled AS (
  SELECT *, CASE WHEN label_name = 'normal' THEN 0 ELSE 1 END AS label,
         duration IS NOT NULL AND src_bytes IS NOT NULL AND dst_bytes IS NOT NULL AS usable
  FROM typed
)
SELECT CAST(count(*) AS BIGINT) AS parsed_rows,
       CAST(count(*) FILTER (WHERE usable) AS BIGINT) AS usable_rows,
       CAST(count(*) FILTER (WHERE usable AND label = 0) AS BIGINT) AS normal_rows,
       CAST(count(*) FILTER (WHERE usable AND label = 1) AS BIGINT) AS attack_rows
FROM labelled
