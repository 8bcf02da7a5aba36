"""DuckDB SQL stating what the queries return, over views named after the
tables (audit_events, scroll_pages, index_catalog, ledger_lines,
report_history).  It is an independent statement of each result, used by the
tests; queries whose result is not fixed (estimates, streams that keep an
arbitrary row per key) have none, and neither have those that return a
lower-cased action key: DuckDB's lower() differs from Python's str.lower() on
final sigma and dotted capital I, where Spark agrees with Python.
"""

from __future__ import annotations

from auditflow import UNKNOWN
from auditflow.functions.text import WHITESPACE

# Python's str.strip() set, spelled as chr() calls.
WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def _strip(x: str) -> str:
    return f"trim({x}, {WS})"


def _short(m: str) -> str:
    return f"CASE WHEN contains({m}, '.') THEN {_strip(f'split_part({m}, {chr(39)}.{chr(39)}, 1)')} ELSE {m} END"


def _tokens(x: str) -> str:
    return f"list_filter(regexp_split_to_array(lower({x}), '[^\\p{{L}}\\p{{N}}_]+'), lambda t: t <> '')"


# Distinct documents in flat form.
DOCS = f"""docs AS (
  SELECT DISTINCT index_name, seq, doc_id, host.name AS host_raw,
         winlog.event_data.SubjectUserName AS user_name, message, ts, ingested_at,
         winlog.event_id AS event_id
  FROM audit_events)"""

# Account rows with defaults and the short message.
ACTS = f"""{DOCS},
acts AS (
  SELECT index_name, seq, doc_id, coalesce(host_raw, '{UNKNOWN}') AS host, user_name,
         coalesce(message, '') AS message, {_short("coalesce(message, '')")} AS short_message, ts
  FROM docs WHERE user_name = 'sa')"""


def _finished(ledger: str) -> str:
    return f"""SELECT DISTINCT {_strip('line')} AS index_name FROM ledger_lines
  WHERE ledger = '{ledger}' AND {_strip('line')} <> ''"""


def _job_base(job: str) -> str:
    return f"""{ACTS},
fin AS ({_finished(job)}),
cand AS (SELECT * FROM acts WHERE index_name NOT IN (SELECT index_name FROM fin)),
known AS (SELECT DISTINCT coalesce(host, '') AS host, coalesce(short_message, '') AS short_message
          FROM report_history WHERE report = '{job}' AND index_name IN (SELECT index_name FROM fin))"""


# Parsed pages and their hits.
PAGES = f"""pg AS (
  SELECT DISTINCT scroll_id, page_no, index_name, body FROM scroll_pages),
pp AS (
  SELECT *, json_valid(body) AS parsed,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.hits.hits[*]') END AS hits
  FROM pg),
hit AS (
  SELECT scroll_id, page_no, index_name AS page_index, unnest(hits) AS h,
         unnest(range(len(hits))) AS position
  FROM pp WHERE parsed),
hitf AS (
  SELECT scroll_id, page_no, page_index, position, h->>'_index' AS index_name, h->>'_id' AS doc_id,
         CASE WHEN json_type(h->'_source'->'host') = 'OBJECT' THEN h->'_source'->'host'->>'name' END AS host,
         h->'_source'->'winlog'->'event_data'->>'SubjectUserName' AS user_name,
         h->'_source'->>'message' AS message,
         coalesce(json_type(h->'_source'->'host') NOT IN ('OBJECT', 'NULL'), false) AS host_fault
  FROM hit),
pagefault AS (
  SELECT p.scroll_id, p.page_no, p.index_name, p.body,
         CASE WHEN NOT p.parsed THEN 'unparsable'
              WHEN EXISTS (SELECT 1 FROM hitf f WHERE f.scroll_id = p.scroll_id AND f.page_no = p.page_no AND f.host_fault)
              THEN 'host_not_object' END AS reason
  FROM pp p),
goodhits AS (
  SELECT * FROM hitf WHERE page_index NOT IN (SELECT index_name FROM pagefault WHERE reason IS NOT NULL)),
firsthits AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY index_name, doc_id
                                              ORDER BY page_index, scroll_id, page_no, position) AS rn
                 FROM goodhits) WHERE rn = 1)"""


def _pending_hits(job: str) -> str:
    """The account's hits in pages of unfinished indices, and the actions that
    are known already."""
    return f"""{PAGES},
fin AS ({_finished(job)}),
known AS (SELECT DISTINCT coalesce(host, '') AS host, coalesce(short_message, '') AS short_message
          FROM report_history WHERE report = '{job}' AND index_name IN (SELECT index_name FROM fin)),
a AS (SELECT page_index, scroll_id, page_no, position, coalesce(host, '{UNKNOWN}') AS host, user_name, doc_id,
             coalesce(message, '') AS message, {_short("coalesce(message, '')")} AS short_message
      FROM firsthits WHERE user_name = 'sa' AND page_index NOT IN (SELECT index_name FROM fin)),
new AS (SELECT a.* FROM a ANTI JOIN known USING (host, short_message))"""


REFERENCE_SQL: dict[str, str] = {
    "first_per_host": f"""WITH {DOCS}
SELECT host, user_name, index_name, seq, message FROM (
  SELECT coalesce(host_raw, '{UNKNOWN}') AS host, user_name, index_name, seq, message,
         row_number() OVER (PARTITION BY coalesce(host_raw, '{UNKNOWN}') ORDER BY index_name, seq) AS rn
  FROM docs WHERE user_name = 'sa') WHERE rn = 1""",
    "first_per_action": f"""WITH {ACTS}
SELECT host, short_message, user_name, index_name, seq, message FROM (
  SELECT *, row_number() OVER (PARTITION BY host, short_message ORDER BY index_name, seq) AS rn FROM acts)
WHERE rn = 1""",
    "first_per_action_per_index": f"""WITH {ACTS}
SELECT index_name, host, short_message, user_name, seq, message FROM (
  SELECT *, row_number() OVER (PARTITION BY index_name, host, short_message ORDER BY seq) AS rn FROM acts)
WHERE rn = 1""",
    "count_hosts": f"""WITH {DOCS}
SELECT count(DISTINCT host_raw) AS hosts FROM docs WHERE user_name = 'sa' AND host_raw IS NOT NULL""",
    "hits_per_index": f"""WITH {DOCS}
SELECT c.index_name, coalesce(n, 0) AS hits FROM index_catalog c
LEFT JOIN (SELECT index_name, count(*) AS n FROM docs WHERE user_name = 'sa' GROUP BY 1) d
ON c.index_name = d.index_name""",
    "first_index_rows": f"""WITH {ACTS},
f AS (SELECT host, short_message, min(index_name) AS index_name FROM acts GROUP BY 1, 2)
SELECT a.index_name, a.seq, a.host, a.short_message, a.user_name, a.message
FROM acts a JOIN f USING (host, short_message, index_name)""",
    "activity_times": f"""WITH {ACTS}
SELECT host, short_message, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS events,
       count(DISTINCT index_name) AS indices
FROM acts GROUP BY 1, 2""",
    "skip_processed": f"""WITH {DOCS},
fin AS ({_finished('unique_actions')})
SELECT index_name, seq, ts FROM docs WHERE index_name NOT IN (SELECT index_name FROM fin)""",
    "term_filter": f"""WITH {DOCS}
SELECT index_name, seq, host_raw AS host, user_name, message FROM docs WHERE user_name = 'sa'""",
    "match_filter": f"""WITH {DOCS}
SELECT index_name, seq, host_raw AS host, user_name, message FROM docs
WHERE list_has_any({_tokens('user_name')}, {_tokens("'sa'")})""",
    "must_filter": f"""WITH {DOCS}
SELECT index_name, seq, event_id, host_raw AS host, user_name, message FROM docs
WHERE user_name = 'sa' AND event_id IN (18453, 18456)""",
    "fill_defaults": f"""WITH {DOCS}
SELECT index_name, seq, coalesce(host_raw, '{UNKNOWN}') AS host, coalesce(user_name, '{UNKNOWN}') AS user_name,
       coalesce(message, '') AS message FROM docs WHERE user_name = 'sa'""",
    "require_fields": f"""WITH {DOCS}
SELECT index_name, seq, concat_ws(',', CASE WHEN host_raw IS NULL THEN 'host' END,
                                       CASE WHEN message IS NULL THEN 'message' END) AS reason
FROM docs WHERE user_name = 'sa' AND (host_raw IS NULL OR message IS NULL)""",
    "exclude_known": f"""WITH {ACTS},
known AS (SELECT DISTINCT coalesce(host, '') AS host, coalesce(short_message, '') AS short_message
          FROM report_history WHERE report = 'unique_actions')
SELECT index_name, seq, host, short_message FROM acts a
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.host = a.host AND k.short_message = a.short_message)""",
    "csv_report_roundtrip": "SELECT report, row_no, host, user_name, index_name, short_message, message FROM report_history",
    "list_indices": f"""WITH {DOCS}
SELECT c.index_name, c.status, coalesce(n, 0) AS documents FROM index_catalog c
LEFT JOIN (SELECT index_name, count(*) AS n FROM docs GROUP BY 1) d ON c.index_name = d.index_name""",
    "ordered_indices": """SELECT CAST(row_number() OVER (ORDER BY index_name) AS INTEGER) AS position, index_name
FROM (SELECT DISTINCT index_name FROM audit_events)""",
    "flatten_audit_log": f"""WITH {DOCS}
SELECT index_name, seq, host_raw AS host, user_name, message, ts FROM docs""",
    "history_keys": """SELECT DISTINCT coalesce(host, '') AS host, coalesce(short_message, '') AS short_message
FROM report_history WHERE report = 'unique_actions'""",
    "read_ledger": f"""SELECT DISTINCT ledger, {_strip('line')} AS index_name FROM ledger_lines
WHERE {_strip('line')} <> ''""",
    "committed_history_keys": f"""WITH fin AS (SELECT DISTINCT ledger, {_strip('line')} AS index_name FROM ledger_lines)
SELECT report, coalesce(host, '') AS host, coalesce(short_message, '') AS short_message, count(*) AS rows
FROM report_history r WHERE EXISTS (SELECT 1 FROM fin WHERE fin.ledger = r.report AND fin.index_name = r.index_name
                                    AND fin.index_name <> '')
GROUP BY 1, 2, 3""",
    "uncommitted_report_rows": f"""WITH fin AS (SELECT DISTINCT ledger, {_strip('line')} AS index_name FROM ledger_lines)
SELECT report, row_no, index_name, host, short_message FROM report_history r
WHERE NOT EXISTS (SELECT 1 FROM fin WHERE fin.ledger = r.report AND fin.index_name = r.index_name
                  AND fin.index_name <> '')""",
    "repeated_report_rows": """SELECT report, host, short_message, index_name, count(*) AS copies,
       min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM report_history GROUP BY report, host, user_name, index_name, short_message, message HAVING count(*) > 1""",
    "pending_indices": f"""WITH l AS (SELECT DISTINCT ledger FROM ledger_lines),
fin AS (SELECT DISTINCT ledger, {_strip('line')} AS index_name FROM ledger_lines WHERE {_strip('line')} <> ''),
p AS (SELECT l.ledger, c.index_name FROM l, (SELECT DISTINCT index_name FROM index_catalog) c
      WHERE NOT EXISTS (SELECT 1 FROM fin WHERE fin.ledger = l.ledger AND fin.index_name = c.index_name))
SELECT ledger, index_name, CAST(row_number() OVER (PARTITION BY ledger ORDER BY index_name) AS INTEGER) AS position
FROM p""",
    "stale_ledger_entries": f"""SELECT ledger, line_no, line, {_strip('line')} AS name,
  CASE WHEN {_strip('line')} = '' THEN 'blank'
       WHEN {_strip('line')} NOT IN (SELECT index_name FROM index_catalog) THEN 'unknown'
       ELSE 'padded' END AS problem
FROM ledger_lines WHERE line NOT IN (SELECT index_name FROM index_catalog)""",
    "index_summary": f"""WITH {DOCS}
SELECT index_name, count(*) AS documents, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT host_raw) AS hosts, count(DISTINCT user_name) AS accounts,
       count(*) FILTER (WHERE user_name = 'sa') AS sa_events,
       count(*) FILTER (WHERE ingested_at > ts + INTERVAL 24 HOURS) AS late_events
FROM docs GROUP BY 1""",
    "late_documents": f"""WITH {DOCS}
SELECT index_name, seq, ts, ingested_at, (epoch_us(ingested_at) - epoch_us(ts)) // 1000000 AS lag_seconds, user_name
FROM docs WHERE ingested_at > ts + INTERVAL 24 HOURS""",
    "duplicate_documents": """SELECT index_name, seq, min(doc_id) AS doc_id, count(*) AS copies,
       count(DISTINCT (doc_id, ts, ingested_at, level, host, winlog, message)) = 1 AS identical
FROM audit_events GROUP BY 1, 2 HAVING count(*) > 1""",
    "hits_per_index_per_account": f"""WITH {DOCS}
SELECT index_name, user_name, count(*) AS events FROM docs GROUP BY 1, 2""",
    "account_name_variants": f"""WITH {DOCS}
SELECT user_name, count(*) AS events, count(DISTINCT host_raw) AS hosts FROM docs
WHERE user_name <> 'sa' AND list_contains({_tokens('user_name')}, 'sa') GROUP BY 1""",
    "new_hosts_per_index": f"""WITH {DOCS},
r AS (SELECT index_name, host_raw AS host FROM docs WHERE user_name = 'sa' AND host_raw IS NOT NULL),
f AS (SELECT host, min(index_name) AS index_name FROM r GROUP BY 1)
SELECT index_name, count(DISTINCT host) AS hosts,
       (SELECT count(*) FROM f WHERE f.index_name = r.index_name) AS new_hosts
FROM r GROUP BY 1""",
    "hosts_per_account": f"""WITH {DOCS},
r AS (SELECT * FROM docs WHERE user_name IS NOT NULL AND host_raw IS NOT NULL)
SELECT user_name, host_raw AS host, index_name, seq, events FROM (
  SELECT *, row_number() OVER (PARTITION BY user_name, host_raw ORDER BY index_name, seq) AS rn,
         count(*) OVER (PARTITION BY user_name, host_raw) AS events FROM r) WHERE rn = 1""",
    "unique_actions_all_accounts": f"""WITH {DOCS},
a AS (SELECT *, coalesce(host_raw, '{UNKNOWN}') AS host, coalesce(message, '') AS msg FROM docs WHERE user_name IS NOT NULL),
b AS (SELECT *, {_short('msg')} AS short_message FROM a)
SELECT user_name, host, short_message, index_name, seq, msg AS message FROM (
  SELECT *, row_number() OVER (PARTITION BY user_name, host, short_message ORDER BY index_name, seq) AS rn FROM b)
WHERE rn = 1""",
    "actions_per_host": f"""WITH {ACTS}
SELECT host, count(*) AS events, count(DISTINCT short_message) AS actions,
       count(DISTINCT {_strip('lower(short_message)')}) AS action_keys, min(ts) AS first_seen, max(ts) AS last_seen
FROM acts GROUP BY 1""",
    "action_message_variants": f"""WITH {DOCS},
a AS (SELECT *, coalesce(message, '') AS msg FROM docs WHERE user_name = 'sa')
SELECT {_short('msg')} AS short_message, count(*) AS events, count(DISTINCT msg) AS messages,
       count(DISTINCT host_raw) AS hosts
FROM a GROUP BY 1""",
    "host_inventory": f"""WITH {DOCS}
SELECT host, 'sa' AS user_name, index_name, seq, ts FROM (
  SELECT host_raw AS host, index_name, seq, ts,
         row_number() OVER (PARTITION BY host_raw ORDER BY index_name, seq) AS rn
  FROM docs WHERE user_name = 'sa' AND host_raw IS NOT NULL) WHERE rn = 1""",
    "host_inventory_report": f"""WITH {DOCS},
h AS (SELECT * FROM (SELECT host_raw AS host, index_name, seq,
                            row_number() OVER (PARTITION BY host_raw ORDER BY index_name, seq) AS rn
                     FROM docs WHERE user_name = 'sa' AND host_raw IS NOT NULL) WHERE rn = 1),
n AS (SELECT count(*) AS n FROM h)
SELECT 1 AS line_no, 'Отчет по пользователям sa' AS value
UNION ALL SELECT 2, repeat('=', 50)
UNION ALL SELECT 3, ''
UNION ALL SELECT CAST(3 + row_number() OVER (ORDER BY index_name, seq) AS INTEGER),
                 'Хост: ' || host || ', Пользователь: sa' FROM h
UNION ALL SELECT CAST(n + 4 AS INTEGER), '' FROM n
UNION ALL SELECT CAST(n + 5 AS INTEGER), repeat('=', 50) FROM n
UNION ALL SELECT CAST(n + 6 AS INTEGER), 'Всего найдено уникальных хостов: ' || CAST(n AS VARCHAR) FROM n""",
    "unique_actions": f"""WITH {_job_base('unique_actions')}
SELECT host, user_name, index_name, short_message, message, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY host, short_message ORDER BY index_name, seq) AS rn FROM cand) c
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM known k WHERE k.host = c.host AND k.short_message = c.short_message)""",
    "unique_actions_per_index": f"""WITH {_job_base('unique_actions_per_index')}
SELECT index_name, host, short_message, user_name, message, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY index_name, host, short_message ORDER BY seq) AS rn FROM cand) c
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM known k WHERE k.host = c.host AND k.short_message = c.short_message)""",
    "new_action_events": f"""WITH {_job_base('new_action_events')},
f AS (SELECT host, short_message, min(index_name) AS index_name FROM cand GROUP BY 1, 2)
SELECT c.host, c.user_name, c.index_name, c.short_message, c.message, c.seq
FROM cand c JOIN f USING (host, short_message, index_name)
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.host = c.host AND k.short_message = c.short_message)""",
    "report_after_run": f"""WITH {_job_base('unique_actions')},
run AS (SELECT host, user_name, index_name, short_message, message FROM (
  SELECT *, row_number() OVER (PARTITION BY host, short_message ORDER BY index_name, seq) AS rn FROM cand) c
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM known k WHERE k.host = c.host AND k.short_message = c.short_message)),
kept AS (SELECT coalesce(host, '') AS host, coalesce(user_name, '') AS user_name, index_name,
                coalesce(short_message, '') AS short_message, coalesce(message, '') AS message
         FROM report_history WHERE report = 'unique_actions' AND index_name IN (SELECT index_name FROM fin))
SELECT DISTINCT *, 'history' AS origin FROM kept
UNION ALL SELECT DISTINCT *, 'run' AS origin FROM run""",
    "ledger_after_run": f"""WITH fin AS ({_finished('unique_actions')}),
proc AS (SELECT index_name FROM index_catalog WHERE status = 'open'
         UNION SELECT DISTINCT index_name FROM audit_events)
SELECT index_name, false AS new FROM fin
UNION ALL SELECT DISTINCT index_name, true FROM proc WHERE index_name NOT IN (SELECT index_name FROM fin)""",
    "daily_incremental_runs": f"""WITH {ACTS},
o AS (SELECT index_name, CAST(row_number() OVER (ORDER BY index_name) AS INTEGER) AS run
      FROM (SELECT DISTINCT index_name FROM audit_events))
SELECT o.run, host, short_message, index_name, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY host, short_message ORDER BY index_name, seq) AS rn FROM acts) a
JOIN o USING (index_name) WHERE rn = 1""",
    "weekly_runs_per_index": f"""WITH {ACTS},
o AS (SELECT index_name, CAST((row_number() OVER (ORDER BY index_name) + 6) // 7 AS INTEGER) AS run
      FROM (SELECT DISTINCT index_name FROM audit_events)),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY index_name, host, short_message ORDER BY seq) AS rn
                     FROM acts) WHERE rn = 1),
r AS (SELECT f.*, o.run, min(o.run) OVER (PARTITION BY host, short_message) AS first_run FROM f JOIN o USING (index_name))
SELECT run, index_name, host, short_message, seq FROM r WHERE run = first_run""",
    "stream_hits_per_index": f"""WITH {DOCS}
SELECT index_name, count(*) AS events FROM docs WHERE user_name = 'sa' GROUP BY 1""",
    "unnest_hits": f"""WITH {PAGES}
SELECT scroll_id, page_no, CAST(position AS INTEGER) AS position, index_name, doc_id, host, user_name, message
FROM hitf""",
    "bad_pages": f"""WITH {PAGES}
SELECT scroll_id, page_no, index_name, reason, body FROM pagefault WHERE reason IS NOT NULL""",
    "index_status": f"""WITH {PAGES}
SELECT p.index_name, count(*) AS pages, count(*) FILTER (WHERE reason IS NOT NULL) AS bad_pages,
       coalesce(sum(len(pp.hits)) FILTER (WHERE reason IS NULL), 0) AS hits,
       CASE WHEN count(*) FILTER (WHERE reason IS NOT NULL) = 0 THEN 'clean' ELSE 'pending' END AS status
FROM pagefault p JOIN pp USING (scroll_id, page_no) GROUP BY 1""",
    "index_coverage": f"""WITH {PAGES},
s AS (SELECT scroll_id, min(index_name) AS index_name, count(DISTINCT page_no) AS pages,
             max(CASE WHEN parsed THEN CAST(json_extract(body, '$.hits.total.value') AS BIGINT) END) AS declared
      FROM pp GROUP BY 1),
r AS (SELECT scroll_id, count(DISTINCT doc_id) AS hits_read FROM hitf GROUP BY 1)
SELECT s.scroll_id, s.index_name, s.pages, s.declared, coalesce(r.hits_read, 0) AS hits_read,
       CASE WHEN s.declared > 0 THEN ((2000 * coalesce(r.hits_read, 0) + s.declared) // (2 * s.declared)) / 10.0 END
         AS percent
FROM s LEFT JOIN r USING (scroll_id)""",
    "report_reconciliation": f"""WITH {ACTS},
fin AS ({_finished('unique_actions')}),
l AS (SELECT host, short_message, count(*) AS events, min(index_name) AS first_index
      FROM acts WHERE index_name IN (SELECT index_name FROM fin) GROUP BY 1, 2),
r AS (SELECT coalesce(host, '') AS host, coalesce(short_message, '') AS short_message, count(*) AS report_rows
      FROM report_history WHERE report = 'unique_actions' AND index_name IN (SELECT index_name FROM fin) GROUP BY 1, 2)
SELECT host, short_message,
       CASE WHEN report_rows IS NULL THEN 'unreported' WHEN events IS NULL THEN 'unlogged' ELSE 'confirmed' END AS status,
       coalesce(events, 0) AS events, coalesce(report_rows, 0) AS report_rows, first_index
FROM l FULL JOIN r USING (host, short_message)""",
    "repeated_pages": f"""WITH {PAGES},
ids AS (SELECT scroll_id, page_no, index_name, list_transform(hits, lambda h: h->>'_id') AS ids FROM pp
        WHERE parsed AND len(hits) > 0),
f AS (SELECT scroll_id, ids, min(page_no) AS first_page_no FROM ids GROUP BY 1, 2)
SELECT i.scroll_id, i.page_no, i.index_name, f.first_page_no, CAST(len(i.ids) AS INTEGER) AS hits
FROM ids i JOIN f ON i.scroll_id = f.scroll_id AND i.ids = f.ids WHERE i.page_no > f.first_page_no""",
    "union_sources": f"""WITH {DOCS}, {PAGES}
SELECT DISTINCT 'events' AS source, index_name, doc_id, host_raw AS host, user_name, message FROM docs
WHERE user_name = 'sa'
UNION ALL
SELECT 'pages', index_name, doc_id, any_value(host), any_value(user_name), any_value(message) FROM hitf
WHERE user_name = 'sa' GROUP BY index_name, doc_id""",
    "host_name_variants": f"""WITH {DOCS},
h AS (SELECT host_raw AS host, count(*) AS events, min(index_name) AS first_index
      FROM docs WHERE user_name = 'sa' AND host_raw IS NOT NULL GROUP BY 1),
k AS (SELECT CASE WHEN regexp_full_match(host, '[0-9]{1,3}([.][0-9]{1,3}){3}') THEN host
                  ELSE lower(split_part(host, '.', 1)) END AS machine, * FROM h),
v AS (SELECT machine, count(*) AS variants FROM k GROUP BY 1 HAVING count(*) > 1)
SELECT k.machine, host, events, first_index, variants FROM k JOIN v USING (machine)""",
    "export_plan": f"""WITH {PAGES},
s AS (SELECT index_name, scroll_id, bool_and(parsed) AS valid, bool_or(parsed AND coalesce(len(hits), 0) = 0) AS ended,
             max(CASE WHEN parsed THEN CAST(json_extract(body, '$.hits.total.value') AS BIGINT) END) AS declared
      FROM pp GROUP BY 1, 2),
r AS (SELECT page_index AS index_name, scroll_id, count(DISTINCT doc_id) AS n FROM hitf GROUP BY 1, 2),
c AS (SELECT s.*, coalesce(n, 0) AS n, coalesce(valid AND ended AND coalesce(n, 0) >= declared, false) AS complete
      FROM s LEFT JOIN r USING (index_name, scroll_id)),
i AS (SELECT index_name, count(*) AS sessions, count(*) FILTER (NOT complete) AS incomplete,
             CAST(sum(greatest(coalesce(declared - n, 0), 0)) AS BIGINT) AS missing FROM c GROUP BY 1),
o AS (SELECT DISTINCT index_name FROM index_catalog WHERE status = 'open')
SELECT index_name, coalesce(sessions, 0) AS sessions, coalesce(incomplete, 0) AS incomplete, coalesce(missing, 0) AS missing,
       CASE WHEN sessions IS NULL THEN 'export' WHEN incomplete > 0 THEN 'repeat' ELSE 'use' END AS action
FROM o FULL JOIN i USING (index_name)""",
    "domain_user_actions": f"""WITH d AS (
  SELECT DISTINCT index_name, seq, ts, host.name AS host, winlog.event_data.SubjectDomainName AS domain,
         winlog.event_data.SubjectUserName AS user_name, {_short("coalesce(message, '')")} AS short_message FROM audit_events)
SELECT domain, user_name, short_message, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS events,
       count(DISTINCT host) AS hosts
FROM d WHERE domain IS NOT NULL AND user_name IS NOT NULL GROUP BY 1, 2, 3""",
    "event_store_loads": """WITH d AS (SELECT CAST(ingested_at AS DATE) AS load_date, index_name, seq FROM audit_events),
n AS (SELECT index_name, seq, min(load_date) AS load_date FROM d GROUP BY 1, 2),
a AS (SELECT load_date, index_name, count(*) AS added FROM n GROUP BY 1, 2),
l AS (SELECT load_date, index_name, count(*) AS delivered FROM d GROUP BY 1, 2)
SELECT load_date, index_name, delivered, coalesce(added, 0) AS added,
       CAST(sum(coalesce(added, 0)) OVER (PARTITION BY index_name ORDER BY load_date) AS BIGINT) AS total
FROM l LEFT JOIN a USING (load_date, index_name)""",
    "report_corrections": f"""WITH {ACTS},
b AS (SELECT CAST(e.ingested_at AS DATE) AS run_date, a.* FROM acts a
      JOIN (SELECT DISTINCT index_name, seq, ingested_at FROM audit_events) e USING (index_name, seq)),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_date, host, short_message ORDER BY index_name, seq) AS r FROM b) WHERE r = 1),
p AS (SELECT *, min((index_name, seq)) OVER (PARTITION BY host, short_message ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best FROM f)
SELECT run_date, host, short_message, CASE WHEN best IS NULL THEN 'added' ELSE 'corrected' END AS change, index_name, seq, message
FROM p WHERE best IS NULL OR (index_name, seq) < best""",
    "action_first_seen_per_host": f"""WITH {ACTS},
f AS (SELECT * FROM acts QUALIFY row_number() OVER (PARTITION BY host, short_message ORDER BY index_name, seq) = 1)
SELECT host, row_number() OVER (PARTITION BY host ORDER BY index_name, seq) AS position, short_message, index_name, seq, ts FROM f""",
    "preceding_accounts": f"""WITH {DOCS},
d AS (SELECT DISTINCT index_name, seq, host_raw AS host, user_name, ts FROM docs WHERE host_raw IS NOT NULL),
p AS (SELECT DISTINCT host, ts AS started FROM (
  SELECT host, ts, lag(ts) OVER (PARTITION BY host ORDER BY ts) AS before FROM d WHERE user_name = 'sa' AND ts IS NOT NULL)
  WHERE before IS NULL OR ts > before + INTERVAL 30 MINUTES)
SELECT host, started, user_name, max(ts) AS last_seen, count(*) AS events FROM p JOIN d USING (host)
WHERE ts BETWEEN started - INTERVAL 60 MINUTES AND started AND user_name NOT IN ('sa', '-') GROUP BY 1, 2, 3""",
    "stream_activity_report": f"""WITH {ACTS}
SELECT host, short_message, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS events,
       arg_min(index_name, (index_name, seq)) AS index_name, arg_min(seq, (index_name, seq)) AS seq, arg_min(message, (index_name, seq)) AS message
FROM acts GROUP BY 1, 2""",
}
