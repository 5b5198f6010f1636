"""Line-first cleaning: judge every line, drop those that fail, then judge the document.

A line fails when it is decorated with symbols or shouting (punctuation), made
of separated link labels (navigation), or hardly says more than a licence, a cookie
notice and the like (boilerplate).  A document that loses more than ``max_loss`` of its
words this way is rejected, as is one that fails the base limits on its length
and on repeated passages.
"""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connwatch.llm.rows import DOCUMENT, document_columns, map_rows

#: Marks that junk text hangs on its words.
SYMBOLS = b"#*$%&|<>"
#: Separators between link labels.
SEPARATORS = (b"|", "»".encode(), "›".encode(), "·".encode(), "•".encode())
#: Phrases of notices that sites print on every page, in lower case, and the words around one that they may account for.
NOTICES = tuple(x.encode() for x in (
    "licensed under", "all rights reserved", "cookie policy", "privacy policy",
    "terms of use", "terms of service", "enable javascript", "lorem ipsum",
    "alle rechte vorbehalten", "datenschutzerklärung", "nutzungsbedingungen", "lizenziert unter",
    "tous droits réservés", "politique de confidentialité", "conditions d'utilisation", "sous licence",
    "todos los derechos reservados", "política de privacidad", "términos de uso", "bajo licencia",
))
NOTICE_WORDS = 30
#: Characters that separate words; no other white space does.
BLANKS = " \t\n\v\f\r"

MIN_WORDS = 50
MAX_REPEATED = 0.5

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean, failed_lines long, clean_text string"
)


def line_fault(line: bytes, words: int, marks_per_word: float = 0.2) -> str | None:
    """The rule that a line of so many words breaks, if any."""
    limit = marks_per_word * words
    if sum(map(line.count, SEPARATORS)) > limit:
        return "navigation"
    marks = len(line) - len(line.translate(None, SYMBOLS)) + line.count(b"!!") + line.count(b"??")
    if marks > limit:
        return "punctuation"
    lowered = line.lower()
    notices = sum(map(lowered.count, NOTICES))
    return "boilerplate" if notices and words <= NOTICE_WORDS * notices else None


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice, the first one included."""
    n = len(words) - 2
    if n < 2:
        return 0
    ids: dict[bytes, int] = {}
    each = np.fromiter(map(ids.setdefault, words, count()), np.int64, n + 2)
    pairs = np.unique(each[:-1] * (n + 2) + each[1:], return_inverse=True)[1]
    windows = pairs[:-1] * (n + 2) + each[2:]
    _, which, found = np.unique(windows, return_inverse=True, return_counts=True)
    twice = found[which] > 1
    covered = np.zeros(n + 2, bool)
    for shift in range(3):
        covered[shift : shift + n] |= twice
    return int(covered.sum())


def judge(text: str | None, max_loss: float) -> tuple:
    """The measures, verdict, number of failed lines and remaining text of one document."""
    text = text or ""
    data = text.encode()
    words = data.split()
    n = len(words)
    seen: set[bytes] = set()
    copies = lost = failed = 0
    kept = []
    for line in data.split(b"\n"):
        if size := len(line.split()):
            copies += line in seen
            seen.add(line)
            if line_fault(line, size):
                lost += size
                failed += 1
                continue
        kept.append(line)
    repeats = repeated_words(words)
    base_failed = n < MIN_WORDS or repeats > MAX_REPEATED * n
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    chars = len(text) - sum(map(text.count, BLANKS))
    passed = not base_failed and lost <= max_loss * n
    return n, chars, symbols, copies, repeats, base_failed, passed, failed, b"\n".join(kept).decode()


def clean_documents(documents: DataFrame, max_loss: float = 0.5) -> DataFrame:
    """Measures, verdict and cleaned text of every document.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A null or empty
    text has no words and is rejected; repeated rows are judged one by one; an
    empty table gives an empty result.  Texts of any length are judged whole.
    ``clean_text`` is the text without the lines that failed.
    """
    def start():
        return lambda doc_id, text: (doc_id, *judge(text, max_loss))

    return map_rows(documents.select("doc_id", "text"), start, SCHEMA)


def keep_clean_documents(documents: DataFrame, max_loss: float = 0.5) -> DataFrame:
    """The documents that pass, with their cleaned text and its length; see ``clean_documents``."""
    def start():
        def row(doc_id, text, lang, source, _):
            *_, passed, _, clean = judge(text, max_loss)
            return doc_id, clean, lang, source, len(clean), passed

        return row

    return map_rows(document_columns(documents), start, f"{DOCUMENT}, passed boolean").where(F.col("passed")).drop("passed")
