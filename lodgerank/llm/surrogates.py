"""Personal data replaced by made-up data of the same kind.

Emails, phone numbers, addresses of machines, card, account and social security
numbers, secrets, and names with a title or an introduction ("My name is") are
found by pattern; a name found once is found wherever it stands in the same text.  Each gets a surrogate drawn by a keyed
hash, with the same format: digits for digits, the same alphabet and length, a
valid check digit where there was one, names of the same script and gender.
The surrogate depends on the value alone, so all mentions stay alike in the
whole corpus.  Surrogates that two values share, or that really occur, are
drawn again until every value has one of its own.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lodgerank.llm.words import text_slices
from lodgerank.sources.files import new_work_dir

EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}")
NUMBERS = re.compile(r"\d[\d .()/-]{5,}\d")
MACHINE = re.compile(r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)")
#: Groups of hexadecimal digits between colons; ``ipaddress`` tells addresses from times.
MACHINE_6 = re.compile(r"(?<![\w:.])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])")
SOCIAL = re.compile(r"(?<![\w.+-])(?!000|666|9)\d{3}([- ])(?!00)\d\d\1(?!0000)\d{4}(?![.,-]?\w)")
IBAN = re.compile(r"(?<!\w)[A-Z]{2}\d\d(?:[ -]?[A-Z\d]{4}){2,7}(?:[ -]?[A-Z\d]{1,3})?(?!\w)")
PHONE = re.compile(
    r"""\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)  # North America from abroad
    | \+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)
    | \+\d(?:[ .()/-]{0,2}\d){7,14}(?!\d)
    | (?<![\w.,+-])(?!\d{1,2}([./-])\d{1,2}\1(?:19|20)\d\d(?!\d))(?:  # at home, but no date
        (?:[18][ .-]?)?\(\d{2,5}\)[ ./-]?\d{2,4}(?:[ .-]?\d{2,4}){1,3}
      | (?:[18][ .-])?[2-9]\d{2}([ .-])\d{3}\2\d{4}
      | 8[ -]\d{3}[ -]\d{3}[ -]\d\d[ -]\d\d
      | [6-9]\d{2}(?:[ ]\d\d){3} | [89]\d(?:[ ]\d{3}[ ]\d\d[ ]\d\d)
      | 0{1,2}[1-9](?:[ ./-]{0,2}\d){7,12}
    )(?![.,-]?\d)
    """,
    re.X,
)
#: Words before a number that make it a phone number in whatever form.
CALLED = re.compile(
    r"\b(?:tel|tél|phone|telephone|téléphone|teléfono|telefon|mobile|móvil|handy|portable|cell|fax|call|тел|телефон)\b"
    r"(?: (?:number|no|nr|at|on)\b)?[.:]*\s*(\(?\d(?:[ .()/-]{0,2}\d){6,13})(?![.,-]?\d)",
    re.I,
)
ACCOUNT = re.compile(r"(?<![\w+])\d(?:[ -]?\d){12,18}(?!\d)")
SECRET = re.compile(r"(?:token|secret|password|api[_-]?key)[\"']?\s*[=:]\s*[\"']?([\w+/=-]{12,})", re.I)
SECRET_WORDS = ("token", "secret", "password", "api")
TITLES = {
    "m": ("Mr", "Herr", "Monsieur", "Señor", "г-н"),
    "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "г-жа"),
    "any": ("Dr", "Prof", "Doctor", "Professor", "Docteur", "Professeur", "Doktor", "Profesor", "доктор", "профессор"),
}
#: What people say before their own name.
INTRODUCTIONS = (
    "my name is", "mein name ist", "ich heiße", "je m'appelle", "je m’appelle", "mon nom est", "me llamo", "mi nombre es",
    "меня зовут",
)
TITLE = rf"(?:{'|'.join(t for titles in TITLES.values() for t in titles)})\b"
NAME = r"[A-ZÀ-ÖØ-ÞА-ЯЁ][a-zß-öø-ÿа-яё]+(?:[A-ZÀ-ÖØ-ÞА-ЯЁ][a-zß-öø-ÿа-яё]+)*"
#: One name between spaces: Larsen, Jean-Luc, O'Brien, or an initial.
PART = rf"(?!{TITLE})(?:(?:[A-Z]['’])?{NAME}(?:-{NAME})*|[A-ZÀ-ÖØ-ÞА-ЯЁ]\b\.?)"
BETWEEN = r"(?:(?:van|von|vom|der|den|de|del|della|di|da|du|la|le|zu|bin|al|el|y)[ \xa0]+)*"
FULL_NAME = rf"(?:(?:Dr|Prof)\b\.?\s+)*({BETWEEN}{PART}(?:[ \xa0]+{BETWEEN}{PART})*)"
NAMED = {g: re.compile(rf"\b(?:{'|'.join(t)})\b\.?\s+{FULL_NAME}") for g, t in TITLES.items()}
INTRODUCED = re.compile(rf"\b(?i:{'|'.join(INTRODUCTIONS)})\s+{FULL_NAME}")
#: Endings that a name takes in a sentence; they stay.
CASES = "s|а|у|ым|ом|е|ой|ы"
#: Syllables of made-up names, and their endings by script and gender.
SYLLABLES = {
    "latin": "ba be di do fa fe ga ka la le li lo ma me mi na ne ni ra re ri ro sa se ta te ti va ve vi".split(),
    "cyrillic": "ба бе ди до фа га ка ла ле ли ло ма ме ми на не ни ра ре ри ро са се та те ти ва ве ви".split(),
}
ENDINGS = {
    ("latin", "m"): "n", ("latin", "f"): "na", ("latin", "any"): "ly", ("latin", "surname"): "rd",
    ("cyrillic", "m"): "н", ("cyrillic", "f"): "на", ("cyrillic", "any"): "ша", ("cyrillic", "surname"): "енко",
}


def find_names(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every mention of the names that have a title or an
    introduction somewhere in the text.  A name is of one kind in the whole text."""
    kinds, low = {}, text.lower()
    found = [(g, m[1]) for g, titles in TITLES.items() if any(t in text for t in titles) for m in NAMED[g].finditer(text)]
    if any(phrase in low for phrase in INTRODUCTIONS):
        found += [("any", m[1]) for m in INTRODUCED.finditer(text)]
    for gender, full_name in found:
        *given, last = [re.findall(NAME, part) for part in full_name.split() if re.search(NAME, part)] or [[]]
        kinds |= {name: "surname" for name in last}
        for name in (name for part in given for name in part):
            kinds.setdefault(name, gender)
    if not kinds:
        return []
    names = "|".join(sorted(kinds, key=lambda name: (-len(name), name)))
    return [(*m.span(), kinds[m[0]]) for m in re.finditer(rf"(?<!\w)(?:{names})(?=(?:{CASES})?(?!\w))", text)]


def _is_address(value: str) -> bool:
    """Whether this is an IPv6 address with a digit and two groups or more."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return len(re.findall(r"[^:]+", value)) > 1 and re.search(r"\d", value) is not None


def _remainder(iban: str) -> int:
    """1 for an international account number with valid check digits."""
    plain = re.sub(r"[ -]", "", iban)
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all personal data in a text, in order, not overlapping."""
    found = []
    if "@" in text:
        found += [(*m.span(), "email") for m in EMAIL.finditer(text)]
    if NUMBERS.search(text):
        for kind, pattern in (("machine", MACHINE), ("phone", PHONE), ("account", ACCOUNT), ("social", SOCIAL)):
            found += [(*m.span(), kind) for m in pattern.finditer(text)]
        found += [(*m.span(1), "phone") for m in CALLED.finditer(text)]
        found += [(*m.span(), "iban") for m in IBAN.finditer(text) if _remainder(m[0]) == 1]
    if text.count(":") > 1:
        found += [(*m.span(), "machine6") for m in MACHINE_6.finditer(text) if _is_address(m[0])]
    low = text.lower()
    if any(word in low for word in SECRET_WORDS):
        found += [(*m.span(1), "secret") for m in SECRET.finditer(text)]
    found += find_names(text)
    out, end = [], 0
    for a, b, kind in sorted(found, key=lambda x: (x[0], -x[1])):
        if a >= end:
            out.append((a, b, kind))
            end = b
    return out


def _luhn(digits: str) -> int:
    """0 for a number with a valid check digit."""
    pairs = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in pairs) % 10


def surrogate(secret: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The ``attempt``-th made-up value for a value of this kind."""
    drawn = int.from_bytes(hashlib.shake_256(secret + f"|{kind}|{attempt}|{value}".encode()).digest(len(value) + 16))

    def draw(choices):
        nonlocal drawn
        drawn, k = divmod(drawn, len(choices))
        return choices[k]

    def alike(part: str) -> str:
        letters = "abcdef" if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", part) else "abcdefghijklmnopqrstuvwxyz"
        return "".join(
            draw("0123456789") if c.isdigit() else draw(letters.upper()) if c.isupper() else draw(letters) if c.isalpha() else c
            for c in part
        )

    if kind == "email":
        name, _, domain = value.rpartition("@")
        host, _, top = domain.rpartition(".")
        return f"{alike(name)}@{surrogate(secret, 'domain', host.lower()) if host else ''}.{top}"
    if kind == "machine":
        spans = [range(1, 10), range(10, 100), range(100, 256)] if attempt < 4 else [range(1, 256)] * 3
        return ".".join(str(draw(spans[len(part) - 1])) for part in value.split("."))
    if kind == "machine6":
        return ":".join(alike(group) for group in value.split(":"))
    if kind == "iban":  # the country stays, and the check digits become valid
        new = alike(value[4:])
        return f"{value[:2]}{98 - _remainder(value[:2] + '00' + new):02}{new}"
    if kind in ("m", "f", "any", "surname"):
        script = "latin" if value[0] < "Ѐ" else "cyrillic"
        length = 2 + attempt // 2
        return "".join(draw(SYLLABLES[script]) for _ in range(length)).capitalize() + ENDINGS[script, kind]
    if kind == "phone":
        kept = re.match(r"\+\d{1,3}(?=\D)|\+\d|0*", value)[0]  # the country stays, or the zeros dialled first
        return kept + alike(value[len(kept) :])
    new = alike(value)
    digits = re.sub(r"\D", "", value)
    if kind == "account" and _luhn(digits) == 0:
        last = next(d for d in "0123456789" if _luhn(re.sub(r"\D", "", new)[:-1] + d) == 0)
        new = new[:-1] + last
    return new


def _attempts(entities: DataFrame, secret: bytes, path: str) -> DataFrame:
    """(kind, value, attempt) of the values whose first surrogate clashed."""

    @pandas_udf("string")
    def propose(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(secret, k, v, a) for k, v, a in zip(kind, value, attempt)], dtype=object)

    spark, k = entities.sparkSession, 0
    real = entities.select("kind", F.col("value").alias("proposal"), F.lit(True).alias("real"))
    now = entities.withColumn("attempt", F.lit(0))
    while True:
        proposed = now.withColumn("proposal", propose("kind", "value", "attempt"))
        turn = F.row_number().over(Window.partitionBy("kind", "proposal").orderBy("attempt", "value"))
        checked = proposed.withColumn("turn", turn).join(real, ["kind", "proposal"], "left")
        clash = (F.col("turn") > 1) | F.col("real").isNotNull()
        checked.select("kind", "value", "attempt", clash.alias("clash")).write.parquet(f"{path}/{k}")
        now, k = spark.read.parquet(f"{path}/{k}"), k + 1
        if now.where("clash").isEmpty():
            return now.where("attempt > 0").drop("clash")
        now = now.select("kind", "value", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """Replace all personal data in ``docs`` (doc_id, text); the key ``secret``
    decides the surrogates.

    One row per document: doc_id, text, n_entities.  Texts without personal data
    stay as they are, null texts null.  Names that have neither a title nor an introduction in
    their text stay too.  Null and repeated doc_ids are documents of their own; no
    rows give no rows.
    """
    spark, key = docs.sparkSession, secret.encode()
    path = new_work_dir(spark, "surrogates")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text in text_slices(batch):
                ids, texts = rows.column("doc_id").to_pylist(), text.to_pylist()
                found = [(i, kind, t[a:b]) for i, t in zip(ids, texts) for a, b, kind in find_entities(t)]
                columns = list(zip(*found)) or [[], [], []]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.string(), pa.string()))],
                    names=["doc_id", "kind", "value"],
                )

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    rows.mapInArrow(find, "doc_id bigint, kind string, value string").write.parquet(f"{path}/mentions")
    mentions = spark.read.parquet(f"{path}/mentions")
    again = _attempts(mentions.select("kind", "value").distinct(), key, f"{path}/attempts")
    # Nearly all values keep their first surrogate; the texts of the others learn the attempt.
    known = mentions.distinct().join(again, ["kind", "value"]).groupBy(F.col("doc_id").alias("of")).agg(
        F.collect_list(F.struct("kind", "value", "attempt")).alias("later")
    )
    known.write.parquet(f"{path}/later")
    known = spark.read.parquet(f"{path}/later")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text in text_slices(batch):
                texts, counts = [], []
                for t, later in zip(text.to_pylist(), rows.column("later").to_pylist()):
                    attempts = {(x["kind"], x["value"]): x["attempt"] for x in later or ()}
                    parts, at, found = [], 0, find_entities(t)
                    for a, b, kind in found:
                        parts += [t[at:a], surrogate(key, kind, t[a:b], attempts.get((kind, t[a:b]), 0))]
                        at = b
                    texts.append("".join(parts) + t[at:])
                    counts.append(len(found))
                new = pa.array(texts, pa.string(), mask=rows.column("text").is_null().to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), new, pa.array(counts, pa.int32())], names=["doc_id", "text", "n_entities"]
                )

    return (
        rows.join(known, F.col("doc_id").eqNullSafe(F.col("of")), "left")
        .select("doc_id", "text", "later")
        .mapInArrow(replace, "doc_id bigint, text string, n_entities int")
    )
