"""Column expressions that clean, tokenize and split post text.

Every function takes and returns a ``Column`` built only from Spark's
built-in functions, so the work stays inside the JVM and inside
whole-stage code generation wherever Spark supports it.
"""

from __future__ import annotations

import weakref

from pyspark import SparkContext
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark ML's default English stop-word list
# (StopWordsRemover.loadDefaultStopWords("english")), 181 words in its own order.
# Kept as text so that code without a live JVM, such as SQL used in tests, can
# use it; a test checks that it still equals the list Spark ships.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she", "her",
    "hers", "herself", "it", "its", "itself", "they", "them", "their", "theirs",
    "themselves", "what", "which", "who", "whom", "this", "that", "these", "those",
    "am", "is", "are", "was", "were", "be", "been", "being", "have", "has", "had",
    "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if",
    "or", "because", "as", "until", "while", "of", "at", "by", "for", "with",
    "about", "against", "between", "into", "through", "during", "before", "after",
    "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where",
    "why", "how", "all", "any", "both", "each", "few", "more", "most", "other",
    "some", "such", "no", "nor", "not", "only", "own", "same", "so", "than", "too",
    "very", "s", "t", "can", "will", "just", "don", "should", "now", "i'll",
    "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd",
    "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're",
    "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't",
    "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't",
    "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't",
    "cannot", "could", "here's", "how's", "let's", "ought", "that's", "there's",
    "what's", "when's", "where's", "who's", "why's", "would",
)

# The six ASCII white-space characters of Java's \s: space, tab, LF, VT, FF, CR.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

# White space for splitting probe texts into words: tab, LF, VT, FF, CR, the
# information separators U+001C-U+001F, NEL, the line and paragraph separators
# and every Unicode space separator. The zero-width space U+200B is not in it.
PROBE_WHITESPACE = (
    "\t\n\x0b\x0c\r"                      # tab, LF, VT, FF, CR
    "\x1c\x1d\x1e\x1f"                     # information separators
    "\x85\u2028\u2029"                     # NEL, line and paragraph separators
    "\x20\xa0\u1680"                       # space, no-break space, ogham space
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"                   # narrow no-break, math, ideographic
)


def _char_class(chars: str) -> str:
    """A regular-expression character class matching exactly ``chars``.

    Consecutive code points become one range: Java tests a class member by
    member, so a class of a few ranges runs faster than one of many single
    characters.
    """
    points = sorted({ord(ch) for ch in chars})
    runs: list[list[int]] = []
    for point in points:
        if runs and point == runs[-1][1] + 1:
            runs[-1][1] = point
        else:
            runs.append([point, point])
    members = [
        f"\\u{lo:04x}" if lo == hi else f"\\u{lo:04x}-\\u{hi:04x}" for lo, hi in runs
    ]
    return "[" + "".join(members) + "]"


PROBE_WHITESPACE_RUN = _char_class(PROBE_WHITESPACE) + "+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Normalize raw post text.

    In this order and with no trimming: lower-case; drop one leading
    ``"rt "``; drop ``http://`` and ``https://`` links up to the next white
    space; drop every character other than ``a-z``, ``0-9`` and ASCII white
    space; collapse runs of two or more white-space characters to one space.
    Punctuation goes before stop words are removed, so ``don't`` becomes
    ``dont``. NULL stays NULL.
    """
    return F.regexp_replace(_known_characters(c), r"\s{2,}", " ")


def _known_characters(c: Column | str) -> Column:
    """The steps of :func:`clean_text` before white space is collapsed."""
    text = F.lower(_col(c))
    text = F.regexp_replace(text, r"^rt ", "")
    text = F.regexp_replace(text, r"https?://\S+", "")
    # On lower-cased text \p{Alnum} (ASCII letters and digits) is a-z0-9: no
    # character lower-cases to an ASCII capital. Java tests this two-member
    # class several times faster than the equivalent [^a-z0-9\s].
    return F.regexp_replace(text, r"[^\p{Alnum}\s]", "")


def tokenize(c: Column | str) -> Column:
    """Lower-case and split on each ASCII white-space character.

    Follows Spark ML's ``Tokenizer``: trailing empty pieces are dropped but a
    leading one is kept, the empty string gives ``[""]`` and a string of
    white space alone gives ``[]``. Unlike ``Tokenizer``, NULL gives ``[]``
    instead of failing the job. Trailing white space is cut with ``rtrim``
    over the six characters rather than a regular expression, so the only
    regular expression is the split itself.

    ``c`` is referenced more than once; pass a column (not a long
    expression) so that Spark computes it once, as :func:`add_post_tokens`
    does.
    """
    text = F.lower(_col(c))
    stripped = F.rtrim(text, F.lit(ASCII_WHITESPACE))
    empty = F.array().cast("array<string>")
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", empty)
        .otherwise(F.coalesce(F.split(stripped, r"\s"), empty))
    )


def remove_stop_words(
    tokens: Column | str, stop_words: tuple[str, ...] | list[str] | None = None
) -> Column:
    """Drop stop words from a token array, ignoring case, keeping order and repeats.

    ``array_except`` would also drop repeated words, which would change word
    counts, so this filters element by element.
    """
    words = [w.lower() for w in (ENGLISH_STOP_WORDS if stop_words is None else stop_words)]
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(words))


def post_tokens(c: Column | str) -> Column:
    """The token array of a raw post: cleaned, tokenized, stop words removed.

    A single expression; on DataFrames prefer :func:`add_post_tokens`, which
    computes the cleaned text once in its own projection.
    """
    return remove_stop_words(tokenize(clean_text(c)))


CLEANED_COLUMN = "__postmood_clean"
STRIPPED_COLUMN = "__postmood_stripped"
SPLIT_COLUMN = "__postmood_split"

_REMOVERS: weakref.WeakKeyDictionary[SparkContext, StopWordsRemover] = weakref.WeakKeyDictionary()


def _stop_word_remover(sc: SparkContext) -> StopWordsRemover:
    """One configured remover per SparkContext; building it costs JVM round trips."""
    remover = _REMOVERS.get(sc)
    if remover is None:
        remover = StopWordsRemover(
            inputCol=SPLIT_COLUMN,
            outputCol="tokens",
            stopWords=list(ENGLISH_STOP_WORDS),
            caseSensitive=False,
            locale="en_US",
        )
        _REMOVERS[sc] = remover
    return remover


def add_post_tokens(df: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
    """Append ``out``: the cleaned, tokenized, stop-word-free tokens of ``text``.

    The same tokens as ``tokenize(clean_text(text))``, for less work: runs of
    white space are split at as a whole instead of being collapsed first, and
    the text is lower-cased and stripped once. The cleaned and the stripped
    text each have a projection of their own. Because later steps refer to
    them several times, Spark's optimizer keeps those projections separate
    instead of copying the regular expressions into every reference, so each
    row is cleaned exactly once. Stop words
    are removed by Spark ML's ``StopWordsRemover`` (case-insensitive, the
    same list as :data:`ENGLISH_STOP_WORDS`), a JVM function that stays
    inside whole-stage code generation, unlike a higher-order ``filter``.
    """
    columns = [F.col("`" + c.replace("`", "``") + "`") for c in df.columns if c != out]
    clean, stripped = F.col(CLEANED_COLUMN), F.col(STRIPPED_COLUMN)
    cleaned = df.select(*columns, _known_characters(text).alias(CLEANED_COLUMN))
    trimmed = cleaned.select(*columns, clean, F.rtrim(clean, F.lit(ASCII_WHITESPACE)).alias(STRIPPED_COLUMN))
    tokens = (
        F.when(stripped != "", F.split(stripped, r"\s+"))
        .when(clean == "", F.array(F.lit("")))
        .otherwise(F.array().cast("array<string>"))
    )
    split = trimmed.select(*columns, tokens.alias(SPLIT_COLUMN))
    remover = _stop_word_remover(df.sparkSession.sparkContext)
    removed = remover.transform(split, {remover.outputCol: out})
    return removed.select(*columns, out)


def split_probe_words(c: Column | str) -> Column:
    """Split a probe text into words on runs of Unicode white space.

    No cleaning: case and punctuation are kept, and empty words are dropped,
    so an empty or all-space text gives ``[]``. NULL stays NULL.
    """
    return F.array_remove(F.split(_col(c), PROBE_WHITESPACE_RUN), "")


def split_probe_words_py(text: str) -> list[str]:
    """The same split as :func:`split_probe_words`, for one Python string."""
    words, current = [], []
    for ch in text:
        if ch in PROBE_WHITESPACE:
            if current:
                words.append("".join(current))
                current = []
        else:
            current.append(ch)
    if current:
        words.append("".join(current))
    return words
