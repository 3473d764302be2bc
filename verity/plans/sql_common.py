"""Building blocks of the DuckDB reference SQL that tests compare jobs against.

The SQL is written from the definitions of each job, independently of the
Spark code: the corpus is a DISTINCT union, statistics are plain GROUP BYs,
naive Bayes is its closed-form formulas.  Views carry the table names
(real_news, fake_news, score_requests, status_stream, sample_articles).
"""

from __future__ import annotations

from verity.functions.stopwords import ENGLISH_STOP_WORDS


def _quote(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


STOP_WORDS_SQL = "[" + ", ".join(_quote(w) for w in ENGLISH_STOP_WORDS) + "]"

# Full Unicode lower-casing maps the dotted capital I to 'i' plus a combining
# dot; DuckDB's lower() maps it to 'i' alone, so it is spelled out first.
_DOTTED_I = "chr(304)"
_COMBINING_DOT = "chr(775)"


def words_sql(col: str) -> str:
    """Token list of a text column, null as empty."""
    lowered = f"lower(replace(coalesce({col}, ''), {_DOTTED_I}, 'i' || {_COMBINING_DOT}))"
    return f"regexp_extract_all({lowered}, '[a-z0-9_]+')"


def drop_stop_words_sql(list_expr: str) -> str:
    return f"list_filter({list_expr}, lambda w: NOT list_contains({STOP_WORDS_SQL}, lower(w)))"


def terms_sql(col: str) -> str:
    return drop_stop_words_sql(words_sql(col))


WHITESPACE_SQL = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def blank_sql(col: str, chars: str = WHITESPACE_SQL) -> str:
    return f"({col} IS NULL OR trim({col}, {chars}) = '')"


URLS_SQL_PATTERN = r"'https?://[^ \t\n\x0B\f\r]+[ \t\n\x0B\f\r]?'"


def strip_urls_sql(col: str) -> str:
    return f"regexp_replace(coalesce({col}, ''), {URLS_SQL_PATTERN}, '', 'g')"


def strip_punct_sql(col: str) -> str:
    return f"regexp_replace(coalesce({col}, ''), '[[:punct:]]', '', 'g')"


CORPUS_CTE = """corpus AS (
  SELECT DISTINCT id, title, text, subject, date, target FROM (
    SELECT article_id AS id, title, text, subject, date, 0 AS target FROM real_news
    UNION ALL
    SELECT article_id AS id, title, text, subject, date, 1 AS target FROM fake_news
  ) u
)"""

SPLIT_CTE = """split AS (
  SELECT *, (('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 100) < 70 AS is_train
  FROM corpus
),
n_train AS (SELECT count(*) AS n FROM split WHERE is_train)"""


def with_corpus(*ctes: str) -> str:
    return "WITH " + ",\n".join((CORPUS_CTE, SPLIT_CTE) + ctes) + "\n"


def vocab_ctes(field: str, size: int, min_df: int = 2, name: str | None = None) -> list[str]:
    """CTEs <name>_terms (every article), <name>_stats and <name>_vocab (slot, term, cf, df, idf)."""
    name = name or field
    return [
        f"""{name}_terms AS (SELECT id, unnest({terms_sql(field)}) AS term FROM split)""",
        f"""{name}_stats AS (
  SELECT t.term, count(*) AS cf, count(DISTINCT t.id) AS df
  FROM {name}_terms t JOIN split s ON s.id = t.id WHERE s.is_train GROUP BY t.term
)""",
        f"""{name}_vocab AS (
  SELECT row_number() OVER (ORDER BY cf DESC, term) - 1 AS slot, term, cf, df,
         ln((n_train.n + 1.0) / (df + 1.0)) AS idf
  FROM {name}_stats, n_train WHERE df >= {min_df}
  ORDER BY cf DESC, term LIMIT {size}
)""",
        f"""{name}_tf AS (
  SELECT t.id, v.slot, count(*)::DOUBLE AS tf, count(*) * v.idf AS x
  FROM {name}_terms t JOIN {name}_vocab v ON v.term = t.term GROUP BY t.id, v.slot, v.idf
)""",
    ]


SUBJECT_CTES = [
    """subject_counts AS (
  SELECT subject, count(*) AS articles FROM split WHERE is_train AND subject IS NOT NULL GROUP BY subject
)""",
    """subject_idx AS (
  SELECT subject, (row_number() OVER (ORDER BY articles DESC, subject) - 1)::DOUBLE AS subject_idx, articles
  FROM subject_counts
)""",
    """subject_x AS (
  SELECT s.id, coalesce(i.subject_idx, (SELECT count(*) FROM subject_counts)::DOUBLE) AS x
  FROM split s LEFT JOIN subject_idx i ON i.subject = s.subject
)""",
]


def vector_sql(field: str, value: str = "x") -> str:
    """Scalar subquery: the dense array of one article's slots of a field
    (the article's alias is d)."""
    return (
        f"(SELECT list(coalesce(f.{value}, 0.0) ORDER BY v.slot) FROM {field}_vocab v "
        f"LEFT JOIN {field}_tf f ON f.slot = v.slot AND f.id = d.id)"
    )


def score_docs_ctes(
    source: str, id_col: str, text_col: str, fields: tuple[str, ...] = ("text",), subject_col: str | None = None
) -> list[str]:
    """CTEs scoring the rows of CTE ``source`` with the fitted naive Bayes of a
    ``naive_bayes_prefix`` (its vocabularies, ``theta`` and ``prior``); every
    field reads ``text_col``.  Ends in ``doc_verdicts(doc_id, prediction, p_positive)``."""
    parts = []
    offset = "0"
    for f in fields:
        parts.append(
            f"""SELECT t.doc_id, v.slot + {offset} AS slot, count(*) * v.idf AS x
  FROM doc_terms t JOIN {f}_vocab v ON v.term = t.term GROUP BY t.doc_id, v.slot, v.idf"""
        )
        offset = f"{offset} + (SELECT count(*) FROM {f}_vocab)"
    if subject_col is not None:
        parts.append(
            f"""SELECT s.{id_col} AS doc_id, {offset} AS slot,
  coalesce(i.subject_idx, (SELECT count(*) FROM subject_counts)::DOUBLE) AS x
  FROM {source} s LEFT JOIN subject_idx i ON i.subject = s.{subject_col}"""
        )
    return [
        f"doc_terms AS (SELECT {id_col} AS doc_id, unnest({terms_sql(text_col)}) AS term FROM {source})",
        "doc_x AS (" + "\nUNION ALL\n".join(parts) + ")",
        """doc_dot AS (
  SELECT x.doc_id, t.k, sum(x.x * t.theta) AS dot FROM doc_x x JOIN theta t ON t.slot = x.slot GROUP BY x.doc_id, t.k
)""",
        f"""doc_raw AS (
  SELECT s.{id_col} AS doc_id, p.k, p.prior + coalesce(d.dot, 0.0) AS raw FROM {source} s CROSS JOIN prior p
  LEFT JOIN doc_dot d ON d.doc_id = s.{id_col} AND d.k = p.k
)""",
        """doc_verdicts AS (
  SELECT r0.doc_id, CASE WHEN r1.raw > r0.raw THEN 1.0 ELSE 0.0 END AS prediction,
         1.0 / (1.0 + exp(r0.raw - r1.raw)) AS p_positive
  FROM doc_raw r0 JOIN doc_raw r1 ON r1.doc_id = r0.doc_id AND r1.k = 1 WHERE r0.k = 0
)""",
    ]


def form_blank_sql(col: str) -> str:
    """Null, or only control characters and spaces."""
    return f"({col} IS NULL OR regexp_full_match({col}, '[\\x00-\\x20]*'))"


def words_contain_sql(col: str, word: str) -> str:
    return f"({col} IS NOT NULL AND list_contains({words_sql(col)}, {_quote(word)}))"


def feature_ctes(fields: tuple[str, ...], with_subject: bool, sizes: dict[str, int]) -> tuple[list[str], str]:
    """CTEs for the assembled long-form features ``feat(id, slot, x)`` and the
    SQL expression of the vector width."""
    ctes: list[str] = []
    for f in ("title", "text"):
        if f in fields:
            ctes += vocab_ctes(f, sizes[f])
    parts = []
    offset = "0"
    for f in fields:
        parts.append(f"SELECT id, slot + {offset} AS slot, x FROM {f}_tf")
        offset = f"{offset} + (SELECT count(*) FROM {f}_vocab)"
    if with_subject:
        ctes += SUBJECT_CTES
        parts.append(f"SELECT id, {offset} AS slot, x FROM subject_x")
        width = f"({offset} + 1)"
    else:
        width = f"({offset})"
    ctes.append("feat AS (" + "\nUNION ALL\n".join(parts) + ")")
    ctes.append(f"width AS (SELECT {width} AS v)")
    return ctes, width


NAIVE_BAYES_CTES = [
    "classes AS (SELECT * FROM (VALUES (0), (1)) c(k))",
    "slots AS (SELECT range AS slot FROM range((SELECT v FROM width)))",
    """class_rows AS (
  SELECT c.k, (SELECT count(*) FROM split s WHERE s.is_train AND s.target = c.k) AS nk FROM classes c
)""",
    """sums AS (
  SELECT s.target AS k, f.slot, sum(f.x) AS s FROM feat f JOIN split s ON s.id = f.id
  WHERE s.is_train GROUP BY s.target, f.slot
)""",
    """s_full AS (
  SELECT c.k, sl.slot, coalesce(a.s, 0.0) AS s FROM classes c CROSS JOIN slots sl
  LEFT JOIN sums a ON a.k = c.k AND a.slot = sl.slot
)""",
    "s_total AS (SELECT k, sum(s) AS total FROM s_full GROUP BY k)",
    """theta AS (
  SELECT f.k, f.slot, f.s, ln((f.s + 1.0) / (t.total + (SELECT v FROM width))) AS theta
  FROM s_full f JOIN s_total t ON t.k = f.k
)""",
    """prior AS (
  SELECT k, nk, ln((nk + 1.0) / ((SELECT n FROM n_train) + 2.0)) AS prior FROM class_rows
)""",
    """dot AS (
  SELECT f.id, t.k, sum(f.x * t.theta) AS dot FROM feat f JOIN theta t ON t.slot = f.slot GROUP BY f.id, t.k
)""",
    """raw AS (
  SELECT s.id, p.k, p.prior + coalesce(d.dot, 0.0) AS raw FROM split s CROSS JOIN prior p
  LEFT JOIN dot d ON d.id = s.id AND d.k = p.k
)""",
    """verdicts AS (
  SELECT s.id, s.target, s.is_train, s.subject,
         CASE WHEN r1.raw > r0.raw THEN 1.0 ELSE 0.0 END AS prediction,
         1.0 / (1.0 + exp(r0.raw - r1.raw)) AS p_positive
  FROM split s JOIN raw r0 ON r0.id = s.id AND r0.k = 0 JOIN raw r1 ON r1.id = s.id AND r1.k = 1
)""",
]


def naive_bayes_prefix(fields: tuple[str, ...], with_subject: bool, sizes: dict[str, int] | None = None) -> str:
    """WITH clause ending in ``verdicts(id, target, is_train, subject, prediction, p_positive)``."""
    sizes = sizes or {"title": 3, "text": 3}
    ctes, _ = feature_ctes(fields, with_subject, sizes)
    return with_corpus(*(ctes + NAIVE_BAYES_CTES))
