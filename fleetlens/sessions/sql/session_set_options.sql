-- The names of the bits in each session's option mask.
WITH decoded AS (
    SELECT DISTINCT server_id, captured_at, session_id, set_options,
           CASE WHEN set_options IS NOT NULL THEN list_filter(
               ['DISABLE_DEF_CNST_CHK', 'IMPLICIT_TRANSACTIONS', 'CURSOR_CLOSE_ON_COMMIT',
                'ANSI_WARNINGS', 'ANSI_PADDING', 'ANSI_NULLS', 'ARITHABORT', 'ARITHIGNORE',
                'QUOTED_IDENTIFIER', 'NOCOUNT', 'ANSI_NULL_DFLT_ON', 'ANSI_NULL_DFLT_OFF',
                'CONCAT_NULL_YIELDS_NULL', 'NUMERIC_ROUNDABORT', 'XACT_ABORT'],
               lambda name, i: set_options & (1 << (i - 1)) <> 0
           ) END AS chosen
    FROM session_samples
)
SELECT * EXCLUDE (chosen),
       if(len(chosen) = 0, '', array_to_string(chosen, ',')) AS option_names,
       len(chosen) AS option_count
FROM decoded
