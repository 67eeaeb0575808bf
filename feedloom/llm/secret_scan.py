"""Secrets in texts: known shapes, and strings too random to be language.

Beside three fixed patterns, long tokens go through a battery of randomness
tests for the encoding their characters suggest: chi-squared uniformity over
the alphabet, runs above and below its middle, and serial correlation. A token
is reported when the battery finds nothing against randomness and harmless
writing is ruled out as its source: words, identifiers, paths and numbers.
Among a document's tokens of like length, which the tests can judge about
equally well, the Benjamini-Hochberg rule decides which p-values of the battery
speak against randomness, so that few random strings are dismissed by chance
however many tokens there are. The second filter is judged by how much less likely such writing yields the token than
random characters of its encoding do, so hexadecimal and decimal strings are
judged as such. Over a document's tokens of like encoding the rate of false
discoveries is held down by the Benjamini-Hochberg rule; numbers and keys are
not counted with plain words.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedloom.llm.frames import documents, id_and_text, slices

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")

DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Encodings from the narrowest alphabet to the widest; a token is read in the first that holds all of it.
ALPHABETS = (
    DIGITS, DIGITS + "abcdef", DIGITS + "ABCDEF", LOWER, UPPER, UPPER + "234567", DIGITS + LOWER, DIGITS + UPPER,
    UPPER + LOWER, UPPER + LOWER + DIGITS, UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_", UPPER + LOWER + DIGITS + "+/-_",
)
ORDERS = [{c: i for i, c in enumerate(a)} for a in ALPHABETS]

# Frequent words of several languages and of technical names, for the letters that follow each other in writing.
WORDS = """
the of and to in is that for it as was with be by on not he his but at are this have from or had an they which one you were all her she there
would their we him been has when who will no more if out so up said what its about than into them can only other time new some could these two may
first then do any like my now over such our man even most made after also did many off before must well back through years where much your way down
should because each just people those good state world government business system information development international experience technology
der die und in den von zu das mit sich des auf ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei einer um am sind
noch wie einem einen so zum war haben nur oder aber vor zur bis mehr durch man dann soll wenn zwischen immer gegen jahr schon gesellschaft entwicklung
wirtschaft moeglichkeit versicherung arbeit verkehr schaft keit lichen heit ungen stadt recht
de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont avec ou son aux comme mais cette ses tout nous leur bien
fait deux meme ans aussi entre temps peut sans encore toujours monde gouvernement question travail beaucoup eaux elle ment
el los del las por con para una su al lo como pero sus este ya todo esta muy sobre tambien hasta hay donde quien desde durante siempre ciudad nuestro
trabajo gobierno desarrollo informacion di che non per sono della alla anche piu questo nella quando stato essere ogni citta
nao uma dos mais foi ele das tem seu sua ser muito het een van niet zijn voor maar ook naar worden deze jaar
user name file path data type value index list string number get set add remove update delete create config test default error http https www com org
html image class object method function module package import export server client request response message key query table column page post id url
src lib usr local bin python script version build check handler manager service unknown exception attribute context parse write read load json xml
"""


def following() -> dict[str, dict[str, float]]:
    """Bits that each letter takes in writing after each other letter, or after ``^``, which stands for a word's start."""
    letters, pairs = Counter("".join(WORDS.split())), Counter()
    for word in WORDS.split():
        pairs.update(zip("^" + word, word, strict=False))
    share = {c: (letters[c] + 5) / (letters.total() + 5 * len(LOWER)) for c in LOWER}
    seen = {a: sum(pairs[a, b] for b in LOWER) for a in "^" + LOWER}
    return {a: {b: -math.log2((pairs[a, b] + 10 * share[b]) / (seen[a] + 10)) for b in LOWER} for a in seen}


FOLLOWING = following()
# How often writing goes on from one sort of character to the next: lower case, capital, digit, sign; "^" starts a token.
SORTS = {
    "^": (0.5, 0.3, 0.1, 0.1), "a": (0.9, 0.04, 0.02, 0.04), "A": (0.35, 0.55, 0.03, 0.07),
    "0": (0.06, 0.06, 0.73, 0.15), "/": (0.55, 0.2, 0.15, 0.1),
}
TURNS = {a: {b: -math.log2(p) for b, p in zip("aA0/", shares, strict=True)} for a, shares in SORTS.items()}
# Written numbers have many zeros, equal digits in a row and digits that count up or down; the rest is even.
ZERO, EQUAL, UP, DOWN, EVEN = 0.25, 0.25, 0.2, 0.05, 0.25
# A day, and perhaps a time, at the start of a number; all are taken as equally likely in two centuries.
STAMP = re.compile(r"(?:19|20)[0-9]{2}(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])((?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9])?")
DAY_BITS, TIME_BITS = math.log2(200 * 12 * 31), math.log2(24 * 60 * 60)


def normal_tail(z: float) -> float:
    """The probability that a standard normal variable exceeds ``z``."""
    return 0.5 * math.erfc(z / math.sqrt(2))


def encoding(token: str) -> dict[str, int]:
    """The places of the characters in the narrowest alphabet that holds all of ``token``."""
    return next(o for o in ORDERS if o.keys() >= set(token))


def randomness(token: str) -> float:
    """The battery's combined p-value under uniform random characters; small for anything regular."""
    order = encoding(token)
    n, letters = len(token), len(order)
    values = [order[c] for c in token]
    # Chi-squared, with its exact mean and variance for expected counts below one, and a normal tail.
    chi = sum(c * c for c in Counter(token).values()) * letters / n - n
    uniform = normal_tail((chi - (letters - 1)) / math.sqrt(2 * (letters - 1) * (n - 1) / n))
    high = [v >= letters / 2 for v in values]
    ups = sum(high)
    mean = 2 * ups * (n - ups) / n + 1
    spread = (mean - 1) * (mean - 2) / (n - 1)
    runs = 1 + sum(a != b for a, b in zip(high, high[1:], strict=False))
    turns = 2 * normal_tail(abs(runs - mean) / math.sqrt(spread)) if spread > 0 else 0.0
    middle = sum(values) / n
    square = sum((v - middle) ** 2 for v in values)
    along = sum((a - middle) * (b - middle) for a, b in zip(values, values[1:], strict=False))
    serial = 2 * normal_tail(abs(along / square + 1 / n) * math.sqrt(n)) if square else 0.0
    # Three tests: the least p-value, corrected for having three chances.
    return min(1.0, 3 * min(uniform, turns, serial))


def digit_bits(before: str, digit: str) -> float:
    """Bits that ``digit`` takes in a written number after the character ``before``."""
    if before not in DIGITS:
        return math.log2(10)
    step = (int(digit) - int(before)) % 10
    return -math.log2(EVEN / 10 + ZERO * (digit == "0") + {0: EQUAL, 1: UP, 9: DOWN}.get(step, 0.0))


def writing_bits(token: str) -> float:
    """Bits that ``token`` takes as harmless writing: the less likely it is as such, the more."""
    bits, sort, before, start = 0.0, "^", "^", 0
    if token.isdigit() and (stamp := STAMP.match(token)):
        bits, sort, before, start = DAY_BITS + (TIME_BITS if stamp[1] else 0.0), "0", "^", stamp.end()
    for c in token[start:]:
        now = "a" if c in LOWER else "A" if c in UPPER else "0" if c in DIGITS else "/"
        bits += TURNS[sort][now]
        if now == "0":
            bits += digit_bits(before, c)
        elif now == "/":
            bits += 2  # one of four signs
        else:
            # A capital after a small letter starts a word.
            inside = before.isalpha() and not (now == "A" and sort == "a")
            bits += FOLLOWING[before.lower() if inside else "^"][c.lower()]
        sort, before = now, c
    return bits


def writing(token: str) -> float:
    """How likely harmless writing yields ``token``, relative to random characters of its encoding; one at most.

    Writing gives a ratio of ``p`` or less with probability ``p`` at most, so it serves as a p-value.
    """
    return 2.0 ** min(0.0, len(token) * math.log2(len(encoding(token))) - writing_bits(token))


def regular_tokens(tokens: list[tuple[int, int, str]], dismissed_rate: float) -> set[int]:
    """Starts of the tokens that the battery dismisses; at most ``dismissed_rate`` of them are expected to be random."""
    lengths = defaultdict(list)
    for start, _, token in tokens:
        lengths[len(token).bit_length()].append((randomness(token), start))
    found = set()
    for judged in lengths.values():
        judged.sort()
        failing = max((i for i, (p, _) in enumerate(judged, 1) if p <= dismissed_rate * i / len(judged)), default=0)
        found.update(start for _, start in judged[:failing])
    return found


def random_tokens(tokens: list[tuple[int, int, str]], false_rate: float) -> list[tuple[int, int]]:
    """Spans of the tokens that are random strings, with at most ``false_rate`` false ones expected among those of an encoding."""
    regular = regular_tokens(tokens, false_rate)
    encodings = defaultdict(list)
    for start, end, token in tokens:
        encodings[len(encoding(token))].append((writing(token), start, end, token))
    found = []
    for judged in encodings.values():
        judged.sort()
        passing = max((i for i, (p, *_) in enumerate(judged, 1) if p <= false_rate * i / len(judged)), default=0)
        found += [(start, end) for _, start, end, _ in judged[:passing] if start not in regular]
    return found


def apart(tokens: list[tuple[int, int, str]], spans: list[tuple[int, int, int]]) -> list[tuple[int, int, str]]:
    """The tokens that touch none of the spans; tokens are in order."""
    free, spans, i = [], sorted(spans), 0
    reach = 0  # the furthest end of all spans that start before the token's end
    for start, end, token in tokens:
        while i < len(spans) and spans[i][0] < end:
            reach = max(reach, spans[i][2])
            i += 1
        if reach <= start:
            free.append((start, end, token))
    return free


def find_secrets(text: str, false_rate: float = 0.01) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret in ``text``, in order; positions are code points."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16] if "AKIA" in text else []
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    tokens = [(m.start(), m.end(), m[0]) for m in TOKEN.finditer(text)]
    if tokens:
        found += [(start, 3, end) for start, end in random_tokens(apart(tokens, found), false_rate)]
    return sorted(found)


def scan_secrets(docs: DataFrame, false_rate: float = 0.01) -> DataFrame:
    """A row per document: counts of each known shape, a digest of their spans, and all spans.

    ``n_assign``, ``n_access`` and ``n_hex`` count the fixed patterns;
    ``base_sha256`` is the digest of their spans (``kind:start:end``, joined
    by commas); ``spans`` lists these and the random strings
    (``random:start:end``), which never overlap them. A null text counts as
    empty; other columns are ignored.
    """
    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                found = find_secrets(text, false_rate)
                kinds = [kind for _, kind, _ in found]
                written = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found]
                base = ",".join(w for w, kind in zip(written, kinds, strict=True) if kind < 3)
                rows.append((*map(kinds.count, range(3)), sha256(base.encode()).hexdigest(), ",".join(written)))
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=names)

    return id_and_text(docs).mapInArrow(scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document."""
    return scan_secrets(documents(spark, folder))
