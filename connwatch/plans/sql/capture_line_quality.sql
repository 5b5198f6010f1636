-- Capture lines kept and dropped by the width check, and kept records whose
-- features are missing or outside the 32-bit range.
WITH split AS (
  SELECT line_id,
         string_split(regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), ',') AS tok
  FROM replay_lines
),
records AS (
  SELECT line_id,
    CASE WHEN regexp_full_match(regexp_replace(tok[1], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(tok[1], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS BIGINT) END AS duration,
    tok[2] AS protocol_type,
    tok[3] AS service,
    tok[4] AS flag,
    CASE WHEN regexp_full_match(regexp_replace(tok[5], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(tok[5], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS BIGINT) END AS src_bytes,
    CASE WHEN regexp_full_match(regexp_replace(tok[6], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(tok[6], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS BIGINT) END AS dst_bytes,
    tok[7] AS land,
    tok[8] AS wrong_fragment,
    tok[9] AS urgent,
    tok[10] AS hot,
    tok[11] AS num_failed_logins,
    tok[12] AS logged_in,
    tok[13] AS num_compromised,
    tok[14] AS root_shell,
    tok[15] AS su_attempted,
    tok[16] AS num_root,
    tok[17] AS num_file_creations,
    tok[18] AS num_shells,
    tok[19] AS num_access_files,
    tok[20] AS num_outbound_cmds,
    tok[21] AS is_host_login,
    tok[22] AS is_guest_login,
    tok[23] AS count,
    tok[24] AS srv_count,
    tok[25] AS serror_rate,
    tok[26] AS srv_serror_rate,
    tok[27] AS rerror_rate,
    tok[28] AS srv_rerror_rate,
    tok[29] AS same_srv_rate,
    tok[30] AS diff_srv_rate,
    tok[31] AS srv_diff_host_rate,
    tok[32] AS dst_host_count,
    tok[33] AS dst_host_srv_count,
    tok[34] AS dst_host_same_srv_rate,
    tok[35] AS dst_host_diff_srv_rate,
    tok[36] AS dst_host_same_src_port_rate,
    tok[37] AS dst_host_srv_diff_host_rate,
    tok[38] AS dst_host_serror_rate,
    tok[39] AS dst_host_srv_serror_rate,
    tok[40] AS dst_host_rerror_rate,
    tok[41] AS dst_host_srv_rerror_rate,
    CASE WHEN tok[42] = 'normal' THEN 0 ELSE 1 END AS label
  FROM split
  WHERE len(tok) >= 42
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM replay_lines) AS lines,
       CAST(count(*) AS BIGINT) AS kept_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM replay_lines) - CAST(count(*) AS BIGINT) AS short_lines,
       CAST(count(*) FILTER (WHERE duration IS NULL OR src_bytes IS NULL OR dst_bytes IS NULL) AS BIGINT)
         AS null_feature_rows,
       CAST(count(*) FILTER (WHERE duration IS NOT NULL AND src_bytes IS NOT NULL AND dst_bytes IS NOT NULL
         AND (duration NOT BETWEEN -2147483648 AND 2147483647
              OR src_bytes NOT BETWEEN -2147483648 AND 2147483647
              OR dst_bytes NOT BETWEEN -2147483648 AND 2147483647)) AS BIGINT) AS wide_feature_rows
FROM records
