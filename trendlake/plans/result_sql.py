"""Plain SQL statements of what several queries return, for cross-checking.

Each constant states one query's result in portable SQL over the dump's
tables registered as views under their own names (posts, votes, comments,
feed_requests, vote_types).  They are written for DuckDB, which evaluates
them without Spark, so the tests can compare two independent engines.
Parameters are ``$name`` placeholders filled by ``render``.
"""

from __future__ import annotations

import datetime as dt
from string import Template


def render(sql: str, **params: object) -> str:
    """Fill ``$name`` placeholders; dates become ``YYYY-MM-DD`` text."""
    values = {k: (v.isoformat() if isinstance(v, dt.date) else v) for k, v in params.items()}
    return Template(sql).substitute(values)


# Calendar day of an event.
_DAY = "CAST(_CreationDate AS DATE)"

TRAILING_FAVORITE_COUNTS_SQL = f"""
SELECT _PostId,
       count(*) FILTER (WHERE {_DAY} > DATE '$as_of' - 7) AS num_favorites_7d,
       count(*) FILTER (WHERE {_DAY} > DATE '$as_of' - 14) AS num_favorites_14d,
       count(*) AS num_favorites_28d,
       DATE '$as_of' AS date
FROM votes
WHERE _VoteTypeId = 5 AND _PostId IS NOT NULL
  AND {_DAY} > DATE '$as_of' - 28 AND {_DAY} <= DATE '$as_of'
GROUP BY _PostId
"""

TRAILING_COMMENT_COUNTS_SQL = f"""
SELECT _PostId,
       count(*) FILTER (WHERE {_DAY} > DATE '$as_of' - 7) AS num_comments_7d,
       count(*) FILTER (WHERE {_DAY} > DATE '$as_of' - 14) AS num_comments_14d,
       count(*) AS num_comments_28d,
       DATE '$as_of' AS date
FROM comments
WHERE _PostId IS NOT NULL
  AND {_DAY} > DATE '$as_of' - 28 AND {_DAY} <= DATE '$as_of'
GROUP BY _PostId
"""

ACTIVITY_OUTER_JOIN_SQL = f"""
WITH f AS ({TRAILING_FAVORITE_COUNTS_SQL}), c AS ({TRAILING_COMMENT_COUNTS_SQL})
SELECT coalesce(f._PostId, c._PostId) AS _PostId,
       f.num_favorites_7d, f.num_favorites_14d, f.num_favorites_28d,
       c.num_comments_7d, c.num_comments_14d, c.num_comments_28d,
       DATE '$as_of' AS date
FROM f FULL OUTER JOIN c ON f._PostId = c._PostId
"""

# Tags by position: drop the first and last character, split on "><".
_TAGS = ("CASE WHEN p._Tags IS NULL THEN NULL "
         "ELSE string_split(substr(p._Tags, 2, greatest(length(p._Tags) - 2, 0)), '><') END")

TRENDING_FEED_SQL = f"""
WITH a AS ({ACTIVITY_OUTER_JOIN_SQL})
SELECT a._PostId, p._Title, p._Body,
       a.num_comments_7d, a.num_comments_14d, a.num_comments_28d,
       a.num_favorites_7d, a.num_favorites_14d, a.num_favorites_28d,
       p._CommentCount AS total_comments, p._FavoriteCount AS total_votes,
       {_TAGS} AS tags, a.date
FROM a JOIN posts p ON a._PostId = p._Id AND p._PostTypeId = 1
"""

FEED_BACKFILL_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS a FROM range(TIMESTAMP '$start', TIMESTAMP '$end' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), ev AS (
  SELECT _PostId, {_DAY} AS day, _VoteTypeId = 5 AS fav FROM votes
  WHERE _VoteTypeId = 5 AND _PostId IS NOT NULL AND _CreationDate IS NOT NULL
  UNION ALL
  SELECT _PostId, {_DAY} AS day, false AS fav FROM comments
  WHERE _PostId IS NOT NULL AND _CreationDate IS NOT NULL
), act AS (
  SELECT ev._PostId, days.a AS date,
         count(*) FILTER (WHERE fav) AS f28,
         count(*) FILTER (WHERE fav AND day > a - 14) AS f14,
         count(*) FILTER (WHERE fav AND day > a - 7) AS f7,
         count(*) FILTER (WHERE NOT fav) AS c28,
         count(*) FILTER (WHERE NOT fav AND day > a - 14) AS c14,
         count(*) FILTER (WHERE NOT fav AND day > a - 7) AS c7
  FROM ev JOIN days ON ev.day > days.a - 28 AND ev.day <= days.a
  GROUP BY ev._PostId, days.a
)
SELECT act._PostId, p._Title, p._Body,
       CASE WHEN c28 > 0 THEN c7 END AS num_comments_7d,
       CASE WHEN c28 > 0 THEN c14 END AS num_comments_14d,
       CASE WHEN c28 > 0 THEN c28 END AS num_comments_28d,
       CASE WHEN f28 > 0 THEN f7 END AS num_favorites_7d,
       CASE WHEN f28 > 0 THEN f14 END AS num_favorites_14d,
       CASE WHEN f28 > 0 THEN f28 END AS num_favorites_28d,
       p._CommentCount AS total_comments, p._FavoriteCount AS total_votes,
       {_TAGS} AS tags, act.date
FROM act JOIN posts p ON act._PostId = p._Id AND p._PostTypeId = 1
"""

POPULAR_POSTS_SQL = f"""
WITH feed AS ({TRENDING_FEED_SQL})
SELECT CAST(row_number() OVER (ORDER BY $column DESC, _PostId) AS INTEGER) AS rank,
       _PostId, _Title, _Body, num_comments_7d, num_comments_14d, num_comments_28d,
       num_favorites_7d, num_favorites_14d, num_favorites_28d, total_comments, total_votes, tags
FROM feed
WHERE list_contains(tags, '$tag') AND $column IS NOT NULL
ORDER BY $column DESC, _PostId
LIMIT $k
"""

_METRIC_ROWS = """
  SELECT _PostId, tags, m.metric, m.metric_value FROM feed,
  (VALUES ('7d_favorites'), ('14d_favorites'), ('28d_favorites'), ('7d_comments'),
          ('14d_comments'), ('28d_comments'), ('total_votes'), ('total_comments')) mm(metric),
  LATERAL (SELECT mm.metric AS metric, CASE mm.metric
      WHEN '7d_favorites' THEN num_favorites_7d WHEN '14d_favorites' THEN num_favorites_14d
      WHEN '28d_favorites' THEN num_favorites_28d WHEN '7d_comments' THEN num_comments_7d
      WHEN '14d_comments' THEN num_comments_14d WHEN '28d_comments' THEN num_comments_28d
      WHEN 'total_votes' THEN total_votes ELSE total_comments END AS metric_value) m
"""

POPULAR_POSTS_ALL_METRICS_SQL = f"""
WITH feed AS ({TRENDING_FEED_SQL}), long AS ({_METRIC_ROWS}),
ranked AS (
  SELECT metric, CAST(row_number() OVER (PARTITION BY metric ORDER BY metric_value DESC, _PostId) AS INTEGER) AS rank,
         _PostId, metric_value
  FROM long WHERE list_contains(tags, '$tag') AND metric_value IS NOT NULL)
SELECT * FROM ranked WHERE rank <= $k
"""

TAG_LEADERBOARD_SQL = f"""
WITH feed AS ({TRENDING_FEED_SQL}),
t AS (SELECT DISTINCT _PostId, $column AS metric_value, unnest(tags) AS tag FROM feed WHERE $column IS NOT NULL),
ranked AS (
  SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY metric_value DESC, _PostId) AS INTEGER) AS rank,
         _PostId, metric_value
  FROM t WHERE tag <> '')
SELECT * FROM ranked WHERE rank <= $k
"""

INVALID_REQUESTS_SQL = """
SELECT request_id, metric, CASE WHEN metric IS NULL THEN 'missing' ELSE 'unknown' END AS reason
FROM feed_requests
WHERE metric IS NULL OR metric NOT IN ('7d_favorites', '14d_favorites', '28d_favorites', '7d_comments',
                                       '14d_comments', '28d_comments', 'total_votes', 'total_comments')
"""

# Distinct non-empty tags of each question, one row per question and tag.
_QUESTION_TAGS = f"""
  SELECT DISTINCT p._Id, t.tag FROM posts p,
  unnest(string_split(substr(p._Tags, 2, greatest(length(p._Tags) - 2, 0)), '><')) t(tag)
  WHERE p._PostTypeId = 1 AND p._Tags IS NOT NULL AND t.tag <> ''
"""

QUESTION_TAGS_SQL = f"""
SELECT p._Id, {_TAGS} AS tags, CAST(len({_TAGS}) AS INTEGER) AS n_tags FROM posts p
"""

TAG_DAILY_FAVORITES_SQL = f"""
WITH qt AS ({_QUESTION_TAGS})
SELECT qt.tag, {_DAY} AS date, count(*) AS favorites
FROM votes v JOIN qt ON v._PostId = qt._Id
WHERE v._VoteTypeId = 5 AND v._CreationDate IS NOT NULL
GROUP BY qt.tag, {_DAY}
"""

TAG_TREND_RISING_SQL = f"""
WITH d AS ({TAG_DAILY_FAVORITES_SQL}),
w AS (
  SELECT tag,
         CAST(coalesce(sum(favorites) FILTER (WHERE date > DATE '$as_of' - 7 AND date <= DATE '$as_of'), 0) AS BIGINT) AS this_week,
         CAST(coalesce(sum(favorites) FILTER (WHERE date > DATE '$as_of' - 14 AND date <= DATE '$as_of' - 7), 0) AS BIGINT) AS last_week
  FROM d GROUP BY tag)
SELECT CAST(row_number() OVER (ORDER BY this_week - last_week DESC, tag COLLATE C) AS INTEGER) AS rank,
       tag, this_week, last_week, this_week - last_week AS growth
FROM w WHERE this_week - last_week > 0
ORDER BY growth DESC, tag COLLATE C LIMIT $k
"""

TAG_COOCCURRENCE_SQL = f"""
WITH qt AS ({_QUESTION_TAGS})
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS questions
FROM qt a JOIN qt b ON a._Id = b._Id AND a.tag COLLATE C < b.tag COLLATE C
GROUP BY a.tag, b.tag
"""

RELATED_TAGS_SQL = f"""
WITH c AS ({TAG_COOCCURRENCE_SQL}),
both_ways AS (SELECT tag_a AS tag, tag_b AS related_tag, questions FROM c
              UNION ALL SELECT tag_b, tag_a, questions FROM c),
r AS (SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY questions DESC, related_tag COLLATE C) AS INTEGER) AS rank,
             related_tag, questions FROM both_ways)
SELECT * FROM r WHERE rank <= $k
"""

TAG_SUMMARY_SQL = f"""
WITH qt AS ({_QUESTION_TAGS}), feed AS ({TRENDING_FEED_SQL})
SELECT qt.tag, count(*) AS questions, count(feed._PostId) AS active_questions,
       CAST(coalesce(sum(feed.num_favorites_28d), 0) AS BIGINT) AS favorites_28d,
       CAST(coalesce(sum(feed.num_comments_28d), 0) AS BIGINT) AS comments_28d
FROM qt LEFT JOIN feed ON qt._Id = feed._PostId
GROUP BY qt.tag
"""

VOTE_TYPE_DAILY_SQL = f"""
SELECT {_DAY} AS date, v._VoteTypeId AS vote_type_id, t.name, count(*) AS votes
FROM votes v LEFT JOIN vote_types t ON v._VoteTypeId = t.vote_type_id
WHERE v._CreationDate IS NOT NULL
GROUP BY {_DAY}, v._VoteTypeId, t.name
"""

BOUNTY_TOTALS_SQL = f"""
SELECT _PostId, count(*) AS bounties, CAST(sum(_BountyAmount) AS BIGINT) AS amount
FROM votes
WHERE _VoteTypeId = 8 AND _PostId IS NOT NULL
  AND {_DAY} > DATE '$as_of' - 28 AND {_DAY} <= DATE '$as_of'
GROUP BY _PostId
"""

POST_PEAK_DAY_SQL = f"""
WITH d AS (SELECT _PostId, {_DAY} AS day, count(*) AS n FROM votes
           WHERE _VoteTypeId = 5 AND _PostId IS NOT NULL AND _CreationDate IS NOT NULL
           GROUP BY _PostId, {_DAY}),
r AS (SELECT *, row_number() OVER (PARTITION BY _PostId ORDER BY n DESC, day) AS rn,
             sum(n) OVER (PARTITION BY _PostId) AS total FROM d)
SELECT _PostId, day AS peak_date, n AS favorites, CAST(total AS BIGINT) AS total FROM r WHERE rn = 1
"""

DAILY_ACTIVE_QUESTIONS_SQL = f"""
WITH feed AS ({FEED_BACKFILL_SQL}),
days AS (SELECT CAST(d AS DATE) AS date FROM range(TIMESTAMP '$start', TIMESTAMP '$end' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
SELECT days.date, count(feed._PostId) AS active_questions, count(feed.num_favorites_28d) AS with_favorites,
       CAST(coalesce(sum(feed.num_favorites_28d), 0) AS BIGINT) AS favorites_28d
FROM days LEFT JOIN feed ON days.date = feed.date
GROUP BY days.date
"""

FEED_METRIC_PERCENTILES_SQL = f"""
WITH feed AS ({TRENDING_FEED_SQL}), long AS ({_METRIC_ROWS}),
names AS (SELECT * FROM (VALUES ('7d_favorites'), ('14d_favorites'), ('28d_favorites'), ('7d_comments'),
          ('14d_comments'), ('28d_comments'), ('total_votes'), ('total_comments')) v(metric))
SELECT names.metric, count(l.metric_value) AS n, min(l.metric_value) AS min,
       quantile_disc(l.metric_value, 0.5) AS p50, quantile_disc(l.metric_value, 0.9) AS p90,
       max(l.metric_value) AS max
FROM names LEFT JOIN (SELECT * FROM long WHERE metric_value IS NOT NULL) l ON names.metric = l.metric
GROUP BY names.metric
"""

HOT_POST_SHARE_SQL = f"""
WITH d AS (SELECT {_DAY} AS date, _PostId, count(*) AS n FROM votes
           WHERE _CreationDate IS NOT NULL AND _PostId IS NOT NULL GROUP BY {_DAY}, _PostId),
r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY n DESC, _PostId) AS rn,
             sum(n) OVER (PARTITION BY date) AS all_votes FROM d)
SELECT date, _PostId AS top_post, n AS top_votes, CAST(all_votes AS BIGINT) AS all_votes,
       n / all_votes AS share
FROM r WHERE rn = 1
"""

COMMENT_AUTHOR_ACTIVITY_SQL = f"""
WITH c AS (SELECT DISTINCT _Id, _UserId, CASE WHEN _UserId IS NULL THEN _UserDisplayName END AS _UserDisplayName,
                  _PostId, _Score FROM comments
           WHERE {_DAY} > DATE '$as_of' - 28 AND {_DAY} <= DATE '$as_of')
SELECT _UserId, _UserDisplayName, count(*) AS comments, count(DISTINCT _PostId) AS distinct_posts,
       CAST(sum(_Score) AS BIGINT) AS score
FROM c GROUP BY _UserId, _UserDisplayName
"""

USER_FAVORITE_COUNTS_SQL = f"""
WITH v AS (SELECT DISTINCT _Id, _UserId, _PostId, _CreationDate FROM votes
           WHERE _VoteTypeId = 5 AND _UserId IS NOT NULL)
SELECT _UserId, count(*) AS favorites, count(DISTINCT _PostId) AS distinct_posts,
       min(CAST(_CreationDate AS DATE)) AS first_day, max(CAST(_CreationDate AS DATE)) AS last_day
FROM v GROUP BY _UserId
"""

ACCEPTED_ANSWER_LATENCY_SQL = """
SELECT q._Id, a._Id AS answer_id,
       CAST(trunc((epoch_us(a._CreationDate) - epoch_us(q._CreationDate)) / 60000000.0) AS BIGINT) AS minutes
FROM posts q JOIN posts a ON q._AcceptedAnswerId = a._Id
WHERE q._PostTypeId = 1
"""

QUESTION_THREAD_ACTIVITY_SQL = f"""
WITH ev AS (
  SELECT _PostId, 1 AS c, 0 AS u FROM comments
  WHERE _PostId IS NOT NULL AND {_DAY} > DATE '$as_of' - 28 AND {_DAY} <= DATE '$as_of'
  UNION ALL
  SELECT _PostId, 0, 1 FROM votes
  WHERE _VoteTypeId = 2 AND _PostId IS NOT NULL AND {_DAY} > DATE '$as_of' - 28 AND {_DAY} <= DATE '$as_of'),
m AS (SELECT _Id AS _PostId, _Id AS thread, false AS is_answer FROM posts WHERE _PostTypeId = 1
      UNION ALL SELECT _Id, _ParentId, true FROM posts WHERE _ParentId IS NOT NULL)
SELECT m.thread AS _PostId, CAST(sum(c) AS BIGINT) AS thread_comments, CAST(sum(u) AS BIGINT) AS thread_upvotes,
       CAST(coalesce(sum(c) FILTER (WHERE is_answer), 0) AS BIGINT) AS answer_comments,
       CAST(coalesce(sum(u) FILTER (WHERE is_answer), 0) AS BIGINT) AS answer_upvotes,
       DATE '$as_of' AS date
FROM ev JOIN m ON ev._PostId = m._PostId
WHERE m.thread IN (SELECT _Id FROM posts WHERE _PostTypeId = 1)
GROUP BY m.thread
"""

RISING_QUESTIONS_SQL = f"""
WITH w AS (
  SELECT _PostId,
         count(*) FILTER (WHERE {_DAY} > DATE '$as_of' - 7) AS this_week,
         count(*) FILTER (WHERE {_DAY} <= DATE '$as_of' - 7) AS last_week
  FROM votes
  WHERE _VoteTypeId = 5 AND {_DAY} > DATE '$as_of' - 14 AND {_DAY} <= DATE '$as_of'
    AND _PostId IN (SELECT _Id FROM posts WHERE _PostTypeId = 1)
  GROUP BY _PostId)
SELECT CAST(row_number() OVER (ORDER BY this_week - last_week DESC, _PostId) AS INTEGER) AS rank,
       _PostId, this_week, last_week, this_week - last_week AS growth
FROM w WHERE this_week - last_week > 0
ORDER BY growth DESC, _PostId LIMIT $k
"""

UNANSWERED_TRENDING_SQL = f"""
WITH feed AS ({TRENDING_FEED_SQL})
SELECT CAST(row_number() OVER (ORDER BY f.num_favorites_28d DESC, f.num_comments_28d DESC NULLS LAST, f._PostId) AS INTEGER) AS rank,
       f._PostId, f._Title, f.num_favorites_28d, f.num_comments_28d, f.tags
FROM feed f JOIN posts p ON f._PostId = p._Id
WHERE p._AcceptedAnswerId IS NULL AND coalesce(p._AnswerCount, 0) = 0 AND f.num_favorites_28d IS NOT NULL
ORDER BY f.num_favorites_28d DESC, f.num_comments_28d DESC NULLS LAST, f._PostId LIMIT $k
"""

FAVORITE_COUNT_RECONCILE_SQL = """
WITH e AS (SELECT _PostId, count(DISTINCT _Id) AS events FROM votes WHERE _VoteTypeId = 5 GROUP BY _PostId),
j AS (SELECT p._Id, coalesce(p._FavoriteCount, 0) AS snapshot, coalesce(e.events, 0) AS events
      FROM posts p LEFT JOIN e ON p._Id = e._PostId WHERE p._PostTypeId = 1)
SELECT _Id, snapshot, events, snapshot - events AS difference FROM j WHERE snapshot <> events
"""

COMMENT_COUNT_RECONCILE_SQL = """
WITH e AS (SELECT _PostId, count(DISTINCT _Id) AS events FROM comments GROUP BY _PostId),
j AS (SELECT p._Id, p._CommentCount AS snapshot, coalesce(e.events, 0) AS events
      FROM posts p LEFT JOIN e ON p._Id = e._PostId)
SELECT _Id, snapshot, events, snapshot - events AS difference FROM j
WHERE snapshot IS NULL OR snapshot <> events
"""

ANSWER_COUNT_RECONCILE_SQL = """
WITH a AS (SELECT _ParentId, count(*) AS present FROM posts WHERE _PostTypeId = 2 GROUP BY _ParentId),
j AS (SELECT p._Id, coalesce(p._AnswerCount, 0) AS snapshot, coalesce(a.present, 0) AS present
      FROM posts p LEFT JOIN a ON p._Id = a._ParentId WHERE p._PostTypeId = 1)
SELECT * FROM j WHERE snapshot <> present
"""

ORPHAN_EVENTS_SQL = f"""
SELECT 'votes' AS table_name, _PostId, count(*) AS events, min({_DAY}) AS first_day, max({_DAY}) AS last_day
FROM votes WHERE _PostId IS NULL OR _PostId NOT IN (SELECT _Id FROM posts) GROUP BY _PostId
UNION ALL
SELECT 'comments', _PostId, count(*), min({_DAY}), max({_DAY})
FROM comments WHERE _PostId IS NULL OR _PostId NOT IN (SELECT _Id FROM posts) GROUP BY _PostId
"""

DUPLICATE_EVENT_ROWS_SQL = """
SELECT 'votes' AS table_name, _Id, count(*) AS copies,
       count(DISTINCT (_PostId, _VoteTypeId, _UserId, _BountyAmount, _CreationDate)) = 1 AS identical
FROM votes GROUP BY _Id HAVING count(*) > 1
UNION ALL
SELECT 'comments', _Id, count(*),
       count(DISTINCT (_PostId, _Score, _Text, _CreationDate, _UserId, _UserDisplayName)) = 1
FROM comments GROUP BY _Id HAVING count(*) > 1
"""

DEDUP_VOTES_SQL = """
SELECT _Id, _PostId, _VoteTypeId, _UserId, _BountyAmount, _CreationDate FROM (
  SELECT *, row_number() OVER (PARTITION BY _Id ORDER BY _CreationDate DESC NULLS LAST, _PostId DESC NULLS LAST,
         _VoteTypeId DESC NULLS LAST, _UserId DESC NULLS LAST, _BountyAmount DESC NULLS LAST) AS rn
  FROM votes) WHERE rn = 1
"""

LATE_VOTES_SQL = f"""
WITH d AS ({DEDUP_VOTES_SQL}),
x AS (SELECT _Id, _PostId, {_DAY} AS date FROM d WHERE _CreationDate IS NOT NULL),
s AS (SELECT *, max(date) OVER (ORDER BY _Id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM x)
SELECT _Id, _PostId, date, prior_max, CAST(prior_max - date AS INTEGER) AS lateness_days
FROM s WHERE prior_max IS NOT NULL AND date < prior_max - $slack
"""

SCORE_FROM_VOTES_SQL = """
WITH c AS (SELECT _PostId, count(DISTINCT _Id) FILTER (WHERE _VoteTypeId = 2) AS up,
                  count(DISTINCT _Id) FILTER (WHERE _VoteTypeId = 3) AS down
           FROM votes WHERE _VoteTypeId IN (2, 3) AND _PostId IS NOT NULL GROUP BY _PostId)
SELECT p._Id, c.up, c.down, c.up - c.down AS net, p._Score AS snapshot, p._Score - (c.up - c.down) AS gap
FROM c JOIN posts p ON c._PostId = p._Id
"""

STREAMING_FAVORITE_COUNTS_SQL = f"""
SELECT _PostId, {_DAY} AS date, count(*) AS favorites FROM votes
WHERE _VoteTypeId = 5 AND _PostId IS NOT NULL AND _CreationDate IS NOT NULL
GROUP BY _PostId, {_DAY}
"""

STREAMING_COMMENT_COUNTS_SQL = f"""
WITH m AS (SELECT max({_DAY}) AS m FROM comments)
SELECT _PostId,
       count(*) FILTER (WHERE {_DAY} > m.m - 7) AS num_comments_7d,
       count(*) FILTER (WHERE {_DAY} > m.m - 14) AS num_comments_14d,
       count(*) AS num_comments_28d,
       m.m AS date
FROM comments, m
WHERE _PostId IS NOT NULL AND {_DAY} > m.m - 28 AND {_DAY} <= m.m
GROUP BY _PostId, m.m
"""

STREAMING_TAG_WINDOWS_SQL = f"""
WITH d AS ({TAG_DAILY_FAVORITES_SQL})
SELECT d.tag, CAST(d.date + CAST(k.i AS INTEGER) AS DATE) AS window_end, CAST(sum(d.favorites) AS BIGINT) AS favorites
FROM d, range(0, 7) k(i)
GROUP BY d.tag, CAST(d.date + CAST(k.i AS INTEGER) AS DATE)
"""

FEED_CHURN_SQL = f"""
WITH feed AS ({FEED_BACKFILL_SQL.replace("TIMESTAMP '$start', TIMESTAMP '$end'", "TIMESTAMP '$start' - INTERVAL 1 DAY, TIMESTAMP '$end'")}),
days AS (SELECT CAST(d AS DATE) AS date FROM range(TIMESTAMP '$start', TIMESTAMP '$end' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
m AS (SELECT DISTINCT _PostId, date FROM feed)
SELECT days.date,
       (SELECT count(*) FROM m WHERE m.date = days.date) AS feed_rows,
       (SELECT count(*) FROM m WHERE m.date = days.date
          AND NOT EXISTS (SELECT 1 FROM m p WHERE p._PostId = m._PostId AND p.date = days.date - 1)) AS entered,
       (SELECT count(*) FROM m p WHERE p.date = days.date - 1
          AND NOT EXISTS (SELECT 1 FROM m WHERE m._PostId = p._PostId AND m.date = days.date)) AS left,
       (SELECT count(*) FROM m WHERE m.date = days.date
          AND EXISTS (SELECT 1 FROM m p WHERE p._PostId = m._PostId AND p.date = days.date - 1)) AS stayed
FROM days
"""

EVENT_DAY_PARTITIONS_SQL = f"""
SELECT 'votes' AS table_name, {_DAY} AS date, count(*) AS rows FROM votes GROUP BY {_DAY}
UNION ALL
SELECT 'comments', {_DAY}, count(*) FROM comments GROUP BY {_DAY}
"""

EVENT_DAY_OVERWRITE_SQL = f"""
SELECT {_DAY} AS date,
       CASE WHEN {_DAY} BETWEEN DATE '$first' AND DATE '$last' THEN count(DISTINCT _Id) ELSE count(*) END AS rows
FROM votes GROUP BY {_DAY}
"""

EVENTS_IN_RANGE_SQL = f"""
SELECT _Id, _PostId, _VoteTypeId, _UserId, _BountyAmount, _CreationDate, {_DAY} AS date
FROM votes WHERE {_DAY} BETWEEN DATE '$start' AND DATE '$end'
"""

FEED_HISTORY_FOLDER_SQL = f"""
WITH feed AS ({FEED_BACKFILL_SQL})
SELECT date, count(*) AS feed_rows, CAST(sum(num_favorites_28d) AS BIGINT) AS favorites_28d
FROM feed GROUP BY date
"""

# Unicode white space (the White_Space property), spelled out for regex engines whose \s is ASCII only.
_WHITE_SPACE_CLASS = r"[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

REQUEST_METRIC_MIX_SQL = f"""
SELECT CAST(submitted_at AS DATE) AS date, metric, count(*) AS requests,
       count(*) FILTER (WHERE tag_text IS NULL
                        OR regexp_replace(tag_text, '{_WHITE_SPACE_CLASS}', '', 'g') = '') AS blank_text
FROM feed_requests
GROUP BY CAST(submitted_at AS DATE), metric
"""

# Request tokens: full Unicode lower-casing (DuckDB's lower maps U+0130 to a plain "i", so the one
# unconditional special case, U+0130 to "i" + U+0307, is written out), split on white space.
_TOKENS = (f"list_filter(regexp_split_to_array(lower(replace(coalesce(tag_text, ''), 'İ', 'i̇')), "
           f"'{_WHITE_SPACE_CLASS}+'), lambda x: x <> '')")

REQUEST_TOKENS_SQL = f"""
SELECT request_id, {_TOKENS} AS tokens, CAST(len({_TOKENS}) AS INTEGER) AS n_tokens FROM feed_requests
"""

_VALID_METRICS = ("('7d_favorites', '14d_favorites', '28d_favorites', '7d_comments', '14d_comments', "
                  "'28d_comments', 'total_votes', 'total_comments')")

_METRIC_VALUE = """CASE r.metric
      WHEN '7d_favorites' THEN f.num_favorites_7d WHEN '14d_favorites' THEN f.num_favorites_14d
      WHEN '28d_favorites' THEN f.num_favorites_28d WHEN '7d_comments' THEN f.num_comments_7d
      WHEN '14d_comments' THEN f.num_comments_14d WHEN '28d_comments' THEN f.num_comments_28d
      WHEN 'total_votes' THEN f.total_votes ELSE f.total_comments END"""

POPULAR_POSTS_BATCH_SQL = f"""
WITH feed AS ({TRENDING_FEED_SQL}),
r AS (SELECT request_id, metric, {_TOKENS} AS tokens FROM feed_requests WHERE metric IN {_VALID_METRICS}),
m AS (SELECT r.request_id, f.*, {_METRIC_VALUE} AS v
      FROM r, feed f
      WHERE len(r.tokens) = 0 OR list_has_all(f.tags, r.tokens)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY v DESC, _PostId) AS rn
           FROM m WHERE v IS NOT NULL)
SELECT request_id, CAST(rn AS INTEGER) AS rank, _PostId, _Title, _Body, num_comments_7d, num_comments_14d,
       num_comments_28d, num_favorites_7d, num_favorites_14d, num_favorites_28d, total_comments, total_votes, tags
FROM ranked WHERE rn <= $k
"""

REQUEST_TAG_DEMAND_SQL = f"""
WITH t AS (SELECT DISTINCT request_id, unnest({_TOKENS}) AS token FROM feed_requests),
known AS ({_QUESTION_TAGS})
SELECT token, count(*) AS requests, token IN (SELECT tag FROM known) AS known
FROM t GROUP BY token
"""

REQUEST_COVERAGE_SQL = f"""
WITH answers AS ({POPULAR_POSTS_BATCH_SQL}),
sizes AS (SELECT request_id, count(*) AS n FROM answers GROUP BY request_id)
SELECT CAST(q.submitted_at AS DATE) AS date, q.metric, count(*) AS requests, count(s.n) AS answered,
       count(*) FILTER (WHERE s.n >= $k) AS full
FROM feed_requests q LEFT JOIN sizes s ON q.request_id = s.request_id
WHERE q.metric IN {_VALID_METRICS}
GROUP BY CAST(q.submitted_at AS DATE), q.metric
"""

FEED_RANK_CHANGES_SQL = f"""
WITH before AS ({TRENDING_FEED_SQL.replace("$as_of", "$before")}),
after AS ({TRENDING_FEED_SQL.replace("$as_of", "$after")}),
a AS (SELECT _PostId, CAST(row_number() OVER (ORDER BY $column DESC, _PostId) AS INTEGER) AS rank_before
      FROM before WHERE $column IS NOT NULL ORDER BY $column DESC, _PostId LIMIT 10),
b AS (SELECT _PostId, CAST(row_number() OVER (ORDER BY $column DESC, _PostId) AS INTEGER) AS rank_after
      FROM after WHERE $column IS NOT NULL ORDER BY $column DESC, _PostId LIMIT 10)
SELECT coalesce(a._PostId, b._PostId) AS _PostId, a.rank_before, b.rank_after,
       CASE WHEN a._PostId IS NULL THEN 'entered' WHEN b._PostId IS NULL THEN 'left' ELSE 'stayed' END AS status
FROM a FULL OUTER JOIN b ON a._PostId = b._PostId
"""

TAG_GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE qt AS ({_QUESTION_TAGS}),
e AS (SELECT DISTINCT a.tag AS s, b.tag AS d FROM qt a JOIN qt b ON a._Id = b._Id AND a.tag <> b.tag),
reach(s, d) AS (SELECT DISTINCT tag, tag FROM qt
                UNION SELECT reach.s, e.d FROM reach JOIN e ON reach.d = e.s),
comp AS (SELECT s AS tag, min(d) AS component FROM reach GROUP BY s)
SELECT tag, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""

ALSO_FAVORITED_SQL = """
WITH p AS (SELECT DISTINCT _UserId, _PostId FROM topic_favorites WHERE _UserId IS NOT NULL AND _PostId IS NOT NULL),
u AS (SELECT _PostId, count(*) AS users FROM p GROUP BY _PostId),
s AS (
  SELECT a._PostId, b._PostId AS companion_id, count(*) AS shared
  FROM p a JOIN p b ON a._UserId = b._UserId AND a._PostId <> b._PostId
  GROUP BY a._PostId, b._PostId),
r AS (
  SELECT s._PostId,
         CAST(row_number() OVER (PARTITION BY s._PostId ORDER BY shared DESC, users, companion_id) AS INTEGER) AS rank,
         companion_id, shared, users
  FROM s JOIN u ON u._PostId = companion_id)
SELECT * FROM r WHERE rank <= $k
"""

PERSONAL_FEED_SQL = f"""
WITH feed AS ({TRENDING_FEED_SQL}), qt AS ({_QUESTION_TAGS}),
seen AS (
  SELECT DISTINCT v._UserId, v._PostId FROM votes v JOIN posts p ON v._PostId = p._Id AND p._PostTypeId = 1
  WHERE v._VoteTypeId = 5 AND v._UserId IS NOT NULL AND CAST(v._CreationDate AS DATE) <= DATE '$as_of'),
ranked AS (
  SELECT _UserId, tag, row_number() OVER (PARTITION BY _UserId ORDER BY count(*) DESC, tag COLLATE C) AS place
  FROM seen JOIN qt ON seen._PostId = qt._Id GROUP BY _UserId, tag),
candidates AS (
  SELECT i._UserId, f._PostId, f.num_favorites_7d, CAST(count(*) AS INTEGER) AS matched_tags
  FROM ranked i JOIN qt ON i.tag = qt.tag JOIN feed f ON f._PostId = qt._Id
  WHERE i.place <= 3 AND f.num_favorites_7d IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM seen s WHERE s._UserId = i._UserId AND s._PostId = f._PostId)
  GROUP BY i._UserId, f._PostId, f.num_favorites_7d),
r AS (
  SELECT _UserId, CAST(row_number() OVER (PARTITION BY _UserId ORDER BY num_favorites_7d DESC, _PostId) AS INTEGER) AS rank,
         _PostId, num_favorites_7d, matched_tags
  FROM candidates)
SELECT * FROM r WHERE rank <= $k
"""

# Runs of days with equal counts: in such a run, the day less its place among equal rows stays the same.
FEED_VALIDITY_INTERVALS_SQL = f"""
WITH feeds AS ({FEED_BACKFILL_SQL}), placed AS (
  SELECT *, date - CAST(row_number() OVER (
    PARTITION BY _PostId, num_comments_7d, num_comments_14d, num_comments_28d, num_favorites_7d, num_favorites_14d, num_favorites_28d
    ORDER BY date) AS INTEGER) AS run FROM feeds)
SELECT _PostId, min(date) AS valid_from, max(date) AS valid_to, num_comments_7d, num_comments_14d, num_comments_28d,
       num_favorites_7d, num_favorites_14d, num_favorites_28d
FROM placed GROUP BY _PostId, run, num_comments_7d, num_comments_14d, num_comments_28d, num_favorites_7d, num_favorites_14d, num_favorites_28d
"""

ANSWERER_ROUTING_SQL = f"""
WITH feed AS ({TRENDING_FEED_SQL}), qt AS ({_QUESTION_TAGS}),
open_questions AS (
  SELECT p._Id, p._OwnerUserId FROM feed f JOIN posts p ON f._PostId = p._Id
  WHERE p._AcceptedAnswerId IS NULL AND coalesce(p._AnswerCount, 0) = 0),
relevant AS (
  SELECT DISTINCT o._Id AS _PostId, o._OwnerUserId AS asker, a._Id AS answer, a._OwnerUserId AS _UserId, a._Score
  FROM open_questions o JOIN qt mine ON mine._Id = o._Id JOIN qt other ON other.tag = mine.tag
  JOIN posts a ON a._ParentId = other._Id AND a._PostTypeId = 2 AND a._OwnerUserId IS NOT NULL),
totals AS (
  SELECT _PostId, _UserId, count(*) AS answers, CAST(sum(_Score) AS BIGINT) AS score
  FROM relevant WHERE _UserId IS DISTINCT FROM asker GROUP BY _PostId, _UserId HAVING sum(_Score) > 0),
ranked AS (
  SELECT _PostId, CAST(row_number() OVER (PARTITION BY _PostId ORDER BY score DESC, answers DESC, _UserId) AS INTEGER) AS rank,
         _UserId, answers, score FROM totals)
SELECT * FROM ranked WHERE rank <= $k
"""
