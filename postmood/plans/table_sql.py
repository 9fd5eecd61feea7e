"""Reference SQL for the table jobs, written for DuckDB.

Each constant states in plain SQL what the job of the same purpose in
``table_jobs`` returns, over the tables registered as views under their
names (``tweets``, ``manual_tweets``, ``probe_texts``, ``word_probes``,
``user_probes``). The tests run both and compare. The SQL is deliberately
naive (one engine, one process); it specifies results, not plans.
"""

from __future__ import annotations

from postmood.functions.text import ENGLISH_STOP_WORDS
from postmood.functions.time import MONTHS, WEEKDAYS, ZONE_OFFSETS

# ASCII white space of the text pipeline: space, tab, LF, VT, FF, CR.
_WS = r"[ \t\n\x0B\f\r]"
_NOT_WS = r"[^ \t\n\x0B\f\r]"
# Unicode white space used to split probe texts.
_PROBE_WS_RUN = (
    r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\x{2028}\x{2029} \x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{202F}\x{205F}\x{3000}]+"
)
_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"


def _clean(x: str) -> str:
    text = f"lower({x})"
    text = f"regexp_replace({text}, '^rt ', '')"
    text = f"regexp_replace({text}, 'https?://{_NOT_WS}+', '', 'g')"
    text = f"regexp_replace({text}, '[^a-z0-9 \\t\\n\\x0B\\f\\r]', '', 'g')"
    return f"regexp_replace({text}, '{_WS}{{2,}}', ' ', 'g')"


def _tokenize(c: str) -> str:
    stripped = f"regexp_replace(lower({c}), '{_WS}+$', '')"
    return (
        f"(CASE WHEN {c} IS NULL THEN []::VARCHAR[] WHEN {c} = '' THEN [''] "
        f"WHEN {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE regexp_split_to_array({stripped}, '{_WS}') END)"
    )


def _remove_stop_words(tokens: str) -> str:
    return f"list_filter({tokens}, lambda t: NOT list_contains({_STOP_LIST}, lower(t)))"


def _epoch_seconds(d: str) -> str:
    layout = (
        "(" + "|".join(WEEKDAYS) + ") (" + "|".join(MONTHS) + ") [0-9]{2} "
        "[0-9]{2}:[0-9]{2}:[0-9]{2} (" + "|".join(ZONE_OFFSETS) + ") [0-9]{4}"
    )
    offsets = " ".join(
        f"WHEN '{z}' THEN {int(o[:3])}" for z, o in ZONE_OFFSETS.items()
    )
    local = f"try_strptime(substr({d}, 5, 16) || substr({d}, 25, 4), '%b %d %H:%M:%S %Y')"
    return (
        f"(CASE WHEN regexp_full_match({d}, '{layout}') THEN "
        f"CAST(epoch({local}) AS BIGINT) - 3600 * (CASE substr({d}, 21, 3) {offsets} END) END)"
    )


def _split_probe(t: str) -> str:
    return f"list_filter(regexp_split_to_array({t}, '{_PROBE_WS_RUN}'), lambda w: w <> '')"


def _utc_hour(e: str) -> str:
    return f"CAST(((({e}) % 86400 + 86400) % 86400) // 3600 AS INTEGER)"


def _posts_cte(table: str = "tweets", name: str = "posts", extra: str = "") -> str:
    return f"""{name} AS (
  SELECT tweet_id, "user", text, {_epoch_seconds('datetime')} AS epoch_s,
         CAST(polarity AS DOUBLE) / 2 - 1 AS sentiment,
         {_remove_stop_words(_tokenize(_clean('text')))} AS tokens{extra}
  FROM {table}
)"""


def _words_cte(posts: str = "posts", name: str = "words", extra: str = "") -> str:
    return f"""{name} AS (
  SELECT tweet_id, sentiment{extra}, unnest(tokens) AS word,
         CAST(unnest(generate_series(0, len(tokens) - 1)) AS INTEGER) AS pos
  FROM {posts}
)"""


_LEXICON_CTE = """lexicon AS (
  SELECT word, count(*) AS count, sum(sentiment) AS total_sentiment,
         sum(sentiment) / count(*) AS avg_sentiment
  FROM words GROUP BY word
)"""

_USERS_CTE = """users AS (
  SELECT "user", count(*) AS count, sum(sentiment) AS total_sentiment,
         sum(sentiment) / count(*) AS avg_sentiment
  FROM posts WHERE "user" IS NOT NULL GROUP BY "user"
)"""

_WITH_LEXICON = f"WITH {_posts_cte()},\n{_words_cte()},\n{_LEXICON_CTE}\n"
_WITH_USERS = f"WITH {_posts_cte()},\n{_USERS_CTE}\n"


CLEANED_TEXTS_SQL = f"SELECT tweet_id, text, {_clean('text')} AS clean FROM tweets"

TOKENIZED_TEXTS_SQL = f"""
SELECT tweet_id, clean, {_tokenize('clean')} AS tokens
FROM (SELECT tweet_id, {_clean('text')} AS clean FROM tweets)
"""

STOP_WORDS_REMOVED_SQL = f"""
SELECT tweet_id, tokens_in, {_remove_stop_words('tokens_in')} AS tokens
FROM (SELECT tweet_id, {_tokenize(_clean('text'))} AS tokens_in FROM tweets)
"""

SCALED_POLARITIES_SQL = (
    "SELECT tweet_id, polarity, CAST(polarity AS DOUBLE) / 2 - 1 AS sentiment FROM tweets"
)

PARSED_TIMESTAMPS_SQL = (
    f"SELECT tweet_id, datetime, {_epoch_seconds('datetime')} AS epoch_seconds FROM tweets"
)

PROBE_WORDS_SQL = (
    f"SELECT text_id, {_split_probe('text')} AS words FROM probe_texts WHERE text IS NOT NULL"
)

PROBE_LENGTHS_SQL = """
SELECT text_id, CAST(length(text) AS INTEGER) AS chars,
       coalesce(length(text) <= 140, false) AS accepted
FROM probe_texts
"""

WORD_OCCURRENCES_SQL = (
    f"WITH {_posts_cte()},\n{_words_cte()}\nSELECT tweet_id, pos, sentiment, word FROM words"
)

WORD_LEXICON_SQL = _WITH_LEXICON + "SELECT word, count, total_sentiment, avg_sentiment FROM lexicon"

AUTHOR_SUMMARY_SQL = _WITH_USERS + 'SELECT "user", count, total_sentiment, avg_sentiment FROM users'

HOURLY_SENTIMENT_SQL = f"""WITH {_posts_cte()}
SELECT {_utc_hour('epoch_s')} AS hour, count(*) AS count, sum(sentiment) AS total_sentiment,
       sum(sentiment) / count(*) AS avg_sentiment
FROM posts WHERE epoch_s IS NOT NULL GROUP BY 1
"""

DAILY_SENTIMENT_SQL = f"""WITH {_posts_cte()}
SELECT CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS date, count(*) AS count,
       sum(sentiment) AS total_sentiment, sum(sentiment) / count(*) AS avg_sentiment
FROM posts WHERE epoch_s IS NOT NULL GROUP BY 1
"""

LABEL_SUM_SQL = f"""WITH {_posts_cte()}
SELECT count(*) AS rows, sum(sentiment) AS sentiment_sum FROM posts
"""

HOURLY_LEXICON_SQL = f"""WITH {_posts_cte()},
timed AS (SELECT *, {_utc_hour('epoch_s')} AS hour FROM posts WHERE epoch_s IS NOT NULL),
{_words_cte('timed', extra=', hour')}
SELECT hour, word, count(*) AS count, sum(sentiment) AS total_sentiment,
       sum(sentiment) / count(*) AS avg_sentiment
FROM words GROUP BY hour, word
"""

DAILY_LEXICON_SQL = f"""WITH {_posts_cte()},
timed AS (
  SELECT *, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS date FROM posts WHERE epoch_s IS NOT NULL
),
{_words_cte('timed', extra=', date')}
SELECT date, word, count(*) AS count, sum(sentiment) AS total_sentiment,
       sum(sentiment) / count(*) AS avg_sentiment
FROM words GROUP BY date, word
"""

HOURLY_AUTHORS_SQL = f"""WITH {_posts_cte()}
SELECT "user", {_utc_hour('epoch_s')} AS hour, count(*) AS count, sum(sentiment) AS total_sentiment,
       sum(sentiment) / count(*) AS avg_sentiment
FROM posts WHERE epoch_s IS NOT NULL AND "user" IS NOT NULL GROUP BY 1, 2
"""

SEARCH_TERM_SENTIMENT_SQL = """
WITH found AS (
  SELECT query, polarity / 2.0 - 1 AS sentiment FROM tweets
  UNION ALL SELECT query, polarity / 2.0 - 1 FROM manual_tweets
)
SELECT query, count(*) AS count, CAST(sum(sentiment) AS DOUBLE) AS total_sentiment,
       CAST(sum(sentiment) AS DOUBLE) / count(*) AS avg_sentiment
FROM found GROUP BY query
"""

WORD_LABEL_COUNTS_SQL = f"""WITH {_posts_cte(extra=', polarity')},
{_words_cte(extra=', polarity')}
SELECT word,
       count(*) FILTER (WHERE polarity = 0) AS negative,
       count(*) FILTER (WHERE polarity = 2) AS neutral,
       count(*) FILTER (WHERE polarity = 4) AS positive,
       count(*) FILTER (WHERE polarity IS NULL OR polarity NOT IN (0, 2, 4)) AS other
FROM words GROUP BY word
"""

SENTIMENT_AT_DEFAULT_HOUR_SQL = f"""WITH {_posts_cte()}
SELECT CAST(1 AS INTEGER) AS hour, count(*) AS count, sum(sentiment) AS total_sentiment,
       CASE WHEN count(*) > 0 THEN sum(sentiment) / count(*) END AS avg_sentiment
FROM posts WHERE epoch_s IS NOT NULL AND {_utc_hour('epoch_s')} = 1
"""

REQUESTED_WORDS_SQL = _WITH_LEXICON + """
SELECT p.probe_id, p.word, l.word IS NOT NULL AS found, coalesce(l.count, 0) AS count,
       l.total_sentiment, l.avg_sentiment
FROM word_probes p LEFT JOIN lexicon l ON p.word = l.word
"""

REQUESTED_USERS_SQL = _WITH_USERS + """
SELECT p.probe_id, p."user", u."user" IS NOT NULL AS found, coalesce(u.count, 0) AS count,
       u.total_sentiment, u.avg_sentiment
FROM user_probes p LEFT JOIN users u ON p."user" = u."user"
"""


def _ranking(source: str, key: str, ascending: bool, min_samples: int = 2, limit: int = 20) -> str:
    direction = "ASC NULLS FIRST" if ascending else "DESC NULLS LAST"
    order = f"avg_sentiment {direction}, count {direction}, {key} {direction}"
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, {key}, count,
       total_sentiment, avg_sentiment
FROM {source} WHERE count >= {min_samples}
ORDER BY {order} LIMIT {limit}
"""


TOP_POSITIVE_WORDS_SQL = _WITH_LEXICON + _ranking("lexicon", "word", ascending=False)
TOP_NEGATIVE_WORDS_SQL = _WITH_LEXICON + _ranking("lexicon", "word", ascending=True)
TOP_POSITIVE_USERS_SQL = _WITH_USERS + _ranking("users", '"user"', ascending=False)
TOP_NEGATIVE_USERS_SQL = _WITH_USERS + _ranking("users", '"user"', ascending=True)

FREQUENT_WORDS_SQL = _WITH_LEXICON + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS INTEGER) AS rank,
       word, count, avg_sentiment
FROM lexicon ORDER BY count DESC, word ASC LIMIT 20
"""

ACTIVE_USERS_SQL = _WITH_USERS + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, "user" ASC) AS INTEGER) AS rank,
       "user", count, avg_sentiment
FROM users ORDER BY count DESC, "user" ASC LIMIT 20
"""

BEST_WORDS_PER_HOUR_SQL = f"""WITH {_posts_cte()},
timed AS (SELECT *, {_utc_hour('epoch_s')} AS hour FROM posts WHERE epoch_s IS NOT NULL),
{_words_cte('timed', extra=', hour')},
hourly AS (
  SELECT hour, word, count(*) AS count, sum(sentiment) / count(*) AS avg_sentiment
  FROM words GROUP BY hour, word
),
ranked AS (
  SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY avg_sentiment DESC NULLS LAST,
         count DESC, word DESC) AS INTEGER) AS rank, word, count, avg_sentiment
  FROM hourly WHERE count >= 2
)
SELECT hour, rank, word, count, avg_sentiment FROM ranked WHERE rank <= 20
"""

_ACCEPTED_WORDS = f"""texts AS (
  SELECT text_id, {_split_probe('text')} AS ws
  FROM probe_texts WHERE text IS NOT NULL AND length(text) <= 140
),
text_words AS (
  SELECT text_id, unnest(ws) AS word,
         CAST(unnest(generate_series(0, len(ws) - 1)) AS INTEGER) AS pos
  FROM texts
)"""

_SCORED_SELECT = """
SELECT w.text_id, w.pos, w.word, l.word IS NOT NULL AS found,
       CASE WHEN l.word IS NOT NULL THEN l.avg_sentiment ELSE 0.0 END AS avg_sentiment,
       CASE WHEN l.word IS NOT NULL THEN l.count ELSE 0 END AS count
FROM text_words w LEFT JOIN lexicon l ON w.word = l.word
"""

PROBE_TEXT_SCORES_SQL = _WITH_LEXICON + "," + _ACCEPTED_WORDS + _SCORED_SELECT

EXAMPLE_TEXT_SCORES_SQL = _WITH_LEXICON + f""",
texts AS (SELECT {_split_probe("' Great great  the coffee bad! great'")} AS ws),
text_words AS (
  SELECT unnest(ws) AS word, CAST(unnest(generate_series(0, len(ws) - 1)) AS INTEGER) AS pos
  FROM texts
)
SELECT w.pos, w.word, l.word IS NOT NULL AS found,
       CASE WHEN l.word IS NOT NULL THEN l.avg_sentiment ELSE 0.0 END AS avg_sentiment,
       CASE WHEN l.word IS NOT NULL THEN l.count ELSE 0 END AS count
FROM text_words w LEFT JOIN lexicon l ON w.word = l.word
ORDER BY w.pos
"""

PROBE_TEXT_TOTALS_SQL = _WITH_LEXICON + f""",
texts AS (
  SELECT text_id, {_split_probe('text')} AS ws
  FROM probe_texts WHERE text IS NOT NULL AND length(text) <= 140
),
found AS (
  SELECT u.text_id, count(l.word) AS found_words, sum(l.avg_sentiment) AS found_sum
  FROM (SELECT text_id, unnest(ws) AS word FROM texts) u JOIN lexicon l ON u.word = l.word
  GROUP BY u.text_id
)
SELECT t.text_id, CAST(len(t.ws) AS INTEGER) AS words,
       CAST(coalesce(f.found_words, 0) AS INTEGER) AS found_words,
       CASE WHEN f.found_words > 0 THEN f.found_sum END AS found_sentiment_sum,
       CASE WHEN f.found_words > 0 THEN f.found_sum / f.found_words END AS found_sentiment_mean
FROM texts t LEFT JOIN found f ON t.text_id = f.text_id
"""

CLEANED_PROBE_SCORES_SQL = _WITH_LEXICON + f""",
texts AS (
  SELECT text_id, {_remove_stop_words(_tokenize(_clean('text')))} AS ws
  FROM probe_texts WHERE text IS NOT NULL AND length(text) <= 140
),
text_words AS (
  SELECT text_id, unnest(ws) AS word,
         CAST(unnest(generate_series(0, len(ws) - 1)) AS INTEGER) AS pos
  FROM texts
)""" + _SCORED_SELECT

MANUAL_POST_SCORES_SQL = f"""WITH {_posts_cte()},
{_words_cte()},
{_LEXICON_CTE},
{_posts_cte('manual_tweets', 'manual', extra=', polarity')},
manual_words AS (
  SELECT tweet_id, polarity, unnest(tokens) AS word,
         CAST(unnest(generate_series(0, len(tokens) - 1)) AS INTEGER) AS pos
  FROM manual
)
SELECT m.tweet_id, m.polarity, m.pos, m.word, l.word IS NOT NULL AS found,
       CASE WHEN l.word IS NOT NULL THEN l.count ELSE 0 END AS count,
       CASE WHEN l.word IS NOT NULL THEN l.avg_sentiment ELSE 0.0 END AS avg_sentiment
FROM manual_words m LEFT JOIN lexicon l ON m.word = l.word
"""

HELDOUT_ACCURACY_SQL = f"""WITH {_posts_cte()},
{_words_cte()},
{_LEXICON_CTE},
labelled AS (SELECT *, row_number() OVER () AS row_id FROM manual_tweets WHERE polarity IN (0, 4)),
{_posts_cte('labelled', 'manual', extra=', polarity, row_id')},
manual_words AS (SELECT row_id, polarity, unnest(tokens) AS word FROM manual),
scores AS (
  SELECT m.row_id, m.polarity, s.score
  FROM manual m LEFT JOIN (
    SELECT w.row_id, sum(l.avg_sentiment) AS score
    FROM manual_words w JOIN lexicon l ON w.word = l.word GROUP BY w.row_id
  ) s ON m.row_id = s.row_id
),
predictions AS (
  SELECT polarity, CASE WHEN score > 0 THEN 4 WHEN score < 0 THEN 0 END AS predicted FROM scores
),
labels AS (SELECT CAST(unnest([0, 4]) AS INTEGER) AS polarity)
SELECT l.polarity, count(p.polarity) AS rows, count(p.predicted) AS predicted,
       count(*) FILTER (WHERE p.predicted = p.polarity) AS correct,
       CASE WHEN count(p.predicted) > 0
            THEN count(*) FILTER (WHERE p.predicted = p.polarity) / count(p.predicted)
       END AS accuracy
FROM labels l LEFT JOIN predictions p ON l.polarity = p.polarity
GROUP BY l.polarity
"""

MERGED_LEXICON_SQL = f"""WITH
all_posts AS (SELECT * FROM tweets UNION ALL SELECT * FROM manual_tweets),
{_posts_cte('all_posts')},
{_words_cte()},
{_LEXICON_CTE}
SELECT word, count, total_sentiment, avg_sentiment FROM lexicon
"""

POLARITY_COUNTS_SQL = """
SELECT polarity, count(*) AS rows, coalesce(polarity IN (0, 2, 4), false) AS valid
FROM tweets GROUP BY polarity
"""

ZONE_PROFILE_SQL = f"""
SELECT zone, count(*) AS rows, count(epoch_s) AS parsed
FROM (
  SELECT CASE WHEN len(string_split(datetime, ' ')) = 6
              THEN string_split(datetime, ' ')[5] END AS zone,
         {_epoch_seconds('datetime')} AS epoch_s
  FROM tweets
)
GROUP BY zone
"""

REPEATED_IDS_SQL = """
SELECT tweet_id, sum(copies) AS rows, count(*) AS distinct_rows, count(*) > 1 AS conflicting
FROM (
  SELECT tweet_id, count(*) AS copies FROM tweets WHERE tweet_id IS NOT NULL
  GROUP BY polarity, tweet_id, datetime, query, "user", text
)
GROUP BY tweet_id HAVING sum(copies) >= 2
"""

QUARANTINED_ROWS_SQL = f"""
SELECT * FROM (
  SELECT polarity, tweet_id, datetime, query, "user", text,
         list_filter([
           CASE WHEN tweet_id IS NULL THEN 'null_id' END,
           CASE WHEN polarity IS NULL OR polarity NOT IN (0, 2, 4) THEN 'bad_polarity' END,
           CASE WHEN {_epoch_seconds('datetime')} IS NULL THEN 'bad_datetime' END,
           CASE WHEN "user" IS NULL THEN 'null_user' END,
           CASE WHEN text IS NULL THEN 'null_text' END
         ], lambda r: r IS NOT NULL) AS reasons
  FROM tweets
) WHERE len(reasons) > 0
"""

MENTIONED_ACCOUNTS_SQL = _WITH_USERS + r""",
mentions AS (
  SELECT unnest(list_distinct(regexp_extract_all(text, '(?:^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)', 1))) AS name, sentiment
  FROM posts
)
SELECT name AS "user", count(*) AS mentions, sum(sentiment) / count(*) AS mention_avg,
       coalesce(any_value(u.count), 0) AS own_posts, any_value(u.avg_sentiment) AS own_avg
FROM mentions LEFT JOIN users u ON u."user" = name GROUP BY name
"""

_NUMBERED = "numbered AS (SELECT *, row_number() OVER () AS row_no FROM tweets)"

AUDITED_LABELS_SQL = f"""WITH {_NUMBERED},
{_posts_cte(table='numbered', extra=', polarity, row_no')},
own AS (
  SELECT row_no, word, count(*) AS k, coalesce(sum(sentiment), 0) AS s
  FROM (SELECT row_no, sentiment, unnest(tokens) AS word FROM posts) GROUP BY row_no, word
),
words AS (SELECT word, sum(k) AS n, sum(s) AS total FROM own GROUP BY word),
scored AS (
  SELECT row_no, sum(k) AS known, sum(k * (total - s) / (n - k)) / sum(k) AS mean
  FROM own JOIN words USING (word) WHERE n > k GROUP BY row_no
),
rounded AS (
  SELECT tweet_id, polarity, CAST(coalesce(known, 0) AS INTEGER) AS known_words,
         CASE WHEN abs(mean) < 1e-9 THEN 0 ELSE mean END AS score
  FROM posts LEFT JOIN scored USING (row_no) WHERE polarity IN (0, 4)
)
SELECT *, coalesce((polarity = 4 AND score < 0) OR (polarity = 0 AND score > 0), false) AS suspect FROM rounded
"""

REQUESTED_COMPANIONS_SQL = f"""WITH {_NUMBERED},
{_posts_cte(table='numbered', extra=', row_no')},
held AS (SELECT row_no, sentiment, unnest(list_distinct(tokens)) AS word FROM posts),
frequency AS (SELECT word, count(*) AS n FROM held GROUP BY word),
shared AS (
  SELECT a.word, b.word AS companion, count(*) AS posts, sum(a.sentiment) / count(*) AS avg_sentiment
  FROM held a JOIN held b ON a.row_no = b.row_no AND a.word <> b.word
  WHERE a.word IN (SELECT word FROM word_probes WHERE word IS NOT NULL) GROUP BY a.word, b.word
),
compared AS (
  SELECT s.*, posts - CAST(a.n * b.n AS DOUBLE) / (SELECT count(*) FROM tweets) AS excess
  FROM shared s JOIN frequency a ON a.word = s.word JOIN frequency b ON b.word = s.companion
)
SELECT word, CAST(row_number() OVER (PARTITION BY word ORDER BY excess DESC, companion) AS INTEGER) AS rank,
       companion, posts, excess, avg_sentiment
FROM compared QUALIFY rank <= 20
"""

LEXICON_AFTER_ERASURE_SQL = f"""WITH kept AS (
  SELECT * FROM tweets
  WHERE "user" IS NULL OR "user" NOT IN (SELECT "user" FROM user_probes WHERE "user" IS NOT NULL)
),
{_posts_cte(table='kept')},
{_words_cte()},
{_LEXICON_CTE}
SELECT word, count, total_sentiment, avg_sentiment FROM lexicon
"""


def _report(name: str, position: str, key: str, query: str) -> str:
    return (
        f"SELECT '{name}' AS report, {position} AS position, {key} AS name, "
        f"count, total_sentiment, avg_sentiment FROM ({query})"
    )


STORED_REPORTS_SQL = " UNION ALL ".join([
    _report("hour", "hour", "NULL::VARCHAR", HOURLY_SENTIMENT_SQL),
    _report("words_positive", "rank", "word", TOP_POSITIVE_WORDS_SQL),
    _report("words_negative", "rank", "word", TOP_NEGATIVE_WORDS_SQL),
    _report("users_positive", "rank", '"user"', TOP_POSITIVE_USERS_SQL),
    _report("users_negative", "rank", '"user"', TOP_NEGATIVE_USERS_SQL),
])

AUTHOR_SESSIONS_SQL = f"""WITH {_posts_cte()},
own AS (SELECT "user", epoch_s AS t, sentiment FROM posts WHERE "user" IS NOT NULL AND epoch_s IS NOT NULL),
gaps AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY "user" ORDER BY t) > 1800, false) AS opens FROM own
),
numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY "user" ORDER BY t) AS session FROM gaps
),
placed AS (
  SELECT *, min(t) OVER s AS first, max(t) OVER s AS last FROM numbered WINDOW s AS (PARTITION BY "user", session)
)
SELECT "user", make_timestamp(first * 1000000) AS started, make_timestamp(last * 1000000) AS ended,
       count(*) AS posts, sum(sentiment) / count(*) AS avg_sentiment,
       sum(sentiment) FILTER (2 * t >= first + last) / count(*) FILTER (2 * t >= first + last)
       - sum(sentiment) FILTER (2 * t < first + last) / nullif(count(*) FILTER (2 * t < first + last), 0) AS change
FROM placed GROUP BY "user", first, last
"""

MOOD_AROUND_MENTIONS_SQL = f"""WITH {_posts_cte()},
timed AS (SELECT * FROM posts WHERE epoch_s IS NOT NULL),
own AS (
  SELECT "user", epoch_s AS t, sum(sentiment) / count(*) AS mood
  FROM timed WHERE "user" IS NOT NULL GROUP BY "user", epoch_s
),
mentions AS (
  SELECT tweet_id, epoch_s AS t, sentiment,
         unnest(list_distinct(regexp_extract_all(text, '(?:^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)', 1))) AS name
  FROM timed
)
SELECT m.tweet_id, m.name AS "user", make_timestamp(m.t * 1000000) AS mentioned_at, m.sentiment AS mention_sentiment,
       make_timestamp(b.t * 1000000) AS before_at, b.mood AS before_sentiment,
       make_timestamp(a.t * 1000000) AS after_at, a.mood AS after_sentiment
FROM mentions m
ASOF LEFT JOIN own b ON m.name = b."user" AND m.t > b.t
ASOF LEFT JOIN own a ON m.name = a."user" AND m.t < a.t
"""

MOOD_CHANGE_POINTS_SQL = f"""WITH days AS ({DAILY_LEXICON_SQL}),
sums AS (
  SELECT word, date, sum(count) OVER w AS n, sum(coalesce(total_sentiment, 0)) OVER w AS s,
         sum(count) OVER b AS n1, sum(coalesce(total_sentiment, 0)) OVER b AS s1
  FROM days
  WINDOW w AS (PARTITION BY word),
         b AS (PARTITION BY word ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
splits AS (
  SELECT word, date, CAST(n1 AS BIGINT) AS before_count, s1 / n1 AS before_avg,
         CAST(n - n1 AS BIGINT) AS after_count, (s - s1) / (n - n1) AS after_avg
  FROM sums WHERE n >= 20 AND n1 IS NOT NULL
),
rated AS (
  SELECT *, round(CAST(before_count AS DOUBLE) * after_count / (before_count + after_count)
                  * (after_avg - before_avg) ** 2, 9) AS strength
  FROM splits
)
SELECT * FROM rated WHERE strength > 0
QUALIFY row_number() OVER (PARTITION BY word ORDER BY strength DESC, date) = 1
"""

LEXICON_CONFIDENCE_SQL = f"""WITH labelled AS (SELECT DISTINCT * FROM tweets WHERE polarity IN (0, 2, 4)),
{_posts_cte('labelled')},
words AS (SELECT unnest(list_distinct(tokens)) AS word, sentiment FROM posts),
means AS (SELECT word, count(*) AS n, avg(sentiment) AS m FROM words GROUP BY word),
halves AS (SELECT *, 1.96 * sqrt((1 - m * m) / n + 1.96 * 1.96 / (n * n)) AS h, 1 + 1.96 * 1.96 / n AS w FROM means)
SELECT word, n AS posts, m AS avg_sentiment, (m - h) / w AS lower, (m + h) / w AS upper FROM halves
"""

PHRASE_LEXICON_SQL = f"""WITH texts AS (
  SELECT CAST(polarity AS DOUBLE) / 2 - 1 AS sentiment,
         list_filter({_tokenize(_clean('text'))}, lambda t: t <> '') AS words
  FROM tweets WHERE polarity IN (0, 2, 4)
),
means AS (SELECT word, avg(sentiment) AS mean FROM (SELECT unnest(words) AS word, sentiment FROM texts) GROUP BY word),
phrases AS (
  SELECT words[i] AS a, words[i + 1] AS b, count(*) AS n, avg(sentiment) AS mean
  FROM (SELECT words, sentiment, unnest(range(1, len(words))) AS i FROM texts) GROUP BY a, b HAVING count(*) >= 2
),
compared AS (
  SELECT a || ' ' || b AS phrase, n, p.mean, least(x.mean, y.mean) AS low, greatest(x.mean, y.mean) AS high
  FROM phrases p JOIN means x ON x.word = a JOIN means y ON y.word = b
)
SELECT phrase, n AS count, mean AS avg_sentiment, low, high,
       CASE WHEN mean < low THEN (mean - low) / sqrt((1 - low * low) / n)
            WHEN mean > high THEN (mean - high) / sqrt((1 - high * high) / n) ELSE 0 END AS evidence
FROM compared
"""

WORDS_OF_THE_DAY_SQL = f"""WITH days AS ({DAILY_LEXICON_SQL}),
compared AS (
  SELECT date, word, count, avg_sentiment,
         round(count - CAST(sum(count) OVER (PARTITION BY word) AS DOUBLE) * sum(count) OVER (PARTITION BY date)
                       / sum(count) OVER (), 9) AS excess
  FROM days
)
SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY excess DESC, word) AS INTEGER) AS rank,
       word, count, excess, avg_sentiment
FROM compared QUALIFY rank <= 20
"""

AUTHORS_IN_DECLINE_SQL = f"""WITH {_posts_cte()},
days AS (
  SELECT "user", CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS date, count(*) AS n,
         sum(coalesce(sentiment, 0)) AS total
  FROM posts WHERE "user" IS NOT NULL AND epoch_s IS NOT NULL GROUP BY 1, 2
),
weeks AS (
  SELECT d."user", d.date,
         sum(e.n) FILTER (e.date > d.date - 7) AS posts, sum(e.total) FILTER (e.date > d.date - 7) AS total,
         sum(e.n) FILTER (e.date <= d.date - 7) AS earlier_posts,
         sum(e.total) FILTER (e.date <= d.date - 7) AS earlier_total
  FROM days d JOIN days e ON e."user" = d."user" AND e.date BETWEEN d.date - 13 AND d.date
  GROUP BY 1, 2
)
SELECT "user", date, CAST(posts AS BIGINT) AS posts, total / posts AS avg_sentiment,
       round(earlier_total / earlier_posts - total / posts, 9) AS decline
FROM weeks WHERE posts >= 5 AND earlier_posts >= 5 AND decline >= 0.5
"""

POSTS_LOADED_ONCE_SQL = f"""WITH loaded AS (
  SELECT DISTINCT * FROM tweets
  WHERE tweet_id IS NOT NULL AND polarity IN (0, 2, 4) AND {_epoch_seconds('datetime')} IS NOT NULL
        AND "user" IS NOT NULL AND text IS NOT NULL
),
{_posts_cte(table='loaded')},
{_words_cte()},
{_LEXICON_CTE}
SELECT word, count, total_sentiment, avg_sentiment FROM lexicon
"""
