"""Replacing personal data in texts by surrogates of the same kind.

The same person, address or number gets the same surrogate in all documents, and different ones
get different surrogates. A surrogate follows from the original and a secret key. It keeps the
original's format: digits stay digits, letters keep their case, card numbers their check digit,
names their gender and script.

Surrogates are drawn for the distinct entities of the whole corpus. A draw counts only if no other
entity has drawn the same, and if it is nobody's real data in the corpus; the rest draw again.
Given names are permuted within the names of their gender and script, which can't collide.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finlake.sources.scratch import ScratchTables

# Given names by (script, gender). No name is in two groups.
GIVEN_NAMES = {
    ("latin", "f"): """
        Abigail Adriana Agnes Aisha Alexandra Alice Alicia Alison Amanda Amelia Amy Ana Andrea Angela Angelika
        Anita Anja Anke Ann Anna Anne Annette Antonia Ashley Astrid Audrey Barbara Beatrice Beatriz Bettina
        Betty Birgit Brenda Brigitte Camille Carla Carmen Carol Caroline Catherine Cecilia Charlotte Chiara
        Chloe Christina Christine Cindy Claire Clara Claudia Cristina Cynthia Deborah Denise Diana Diane Donna
        Doris Dorothy Elena Elisabeth Elizabeth Ella Elsa Emily Emma Erika Esther Eva Evelyn Fatima Fiona
        Florence Francesca Franziska Frida Gabriela Gabriele Giulia Gloria Hanna Hannah Heather Heidi Heike
        Helen Helena Helga Ines Inga Ingrid Inés Irene Irina Isabel Isabella Jacqueline Jana Jane Janet Janice
        Jennifer Jessica Joan Johanna Joyce Judith Judy Julia Julie Karen Karin Katharina Katherine Kathleen
        Katja Kelly Kimberly Kristin Larissa Laura Lea Lena Leonie Linda Lisa Lucia Lucy Luisa Lynn Madeleine
        Magdalena Manuela Margaret Margarita Maria Marie Marina Marion Marta Martha Martina Mary Megan Melanie
        Melissa Michelle Monika Mónica Nadia Nancy Natalia Natalie Nicole Nina Nora Olga Olivia Pamela Patricia
        Paula Petra Pilar Priya Rachel Rebecca Regina Renate Rita Rosa Ruth Sabine Samantha Sandra Sara Sarah
        Sharon Shirley Silvia Simone Sofia Sonja Sophie Stefanie Stephanie Susan Susanne Svetlana Sylvia Tanja
        Tatiana Teresa Theresa Tina Ursula Valentina Valerie Vanessa Vera Veronica Victoria Virginia Wendy
        Yvonne Zoe
    """,
    ("latin", "m"): """
        Aaron Adam Adrian Ahmed Alan Albert Alejandro Alessandro Alex Alexander Alexandre Alfred Ali Andreas
        Andrew André Andrés Angelo Anthony Antoine Anton Antonio Arnold Arthur Axel Ben Benjamin Bernard Bernd
        Bernhard Björn Boris Brandon Brian Bruce Bruno Carl Carlos Charles Christoph Christopher Claude Claus
        Craig Cristian Daniel David Dennis Diego Dieter Dirk Dmitri Dominik Donald Douglas Dylan Edgar Eduardo
        Edward Emil Emmanuel Enrique Eric Erich Erik Ernst Ethan Eugene Fabian Federico Felix Ferdinand Fernando
        Florian Francesco Francisco Franz François Fred Frederick Friedrich Gabriel Gary Georg George Georges
        Gerald Gerhard Gilbert Giovanni Giuseppe Greg Gregory Guillaume Gustav Günter Hans Harald Harold Harry
        Hassan Heinrich Heinz Helmut Henry Herbert Hermann Howard Hugo Ian Igor Ivan Jack Jacob Jacques Jakob
        James Jan Jason Javier Jean Jeff Jeffrey Jens Jeremy Jerry Jesús Jim Joachim Joe Joel Johann Johannes
        John Jonas Jonathan Jorge Josef Joseph Joshua José Juan Julian Julien Justin Jürgen Karl Keith Kenneth
        Kevin Klaus Konrad Kurt Kyle Larry Lars Laurent Lawrence Leo Leon Leonardo Louis Luc Luca Lucas Luis
        Lukas Manfred Manuel Marc Marcel Marco Marcus Mario Markus Martin Mateo Matteo Matthew Matthias Maurice
        Max Maximilian Michael Michel Miguel Mike Mohamed Mohammed Muhammad Nathan Nicholas Nicolas Nikolai Noah
        Norbert Oliver Olivier Oscar Oskar Otto Pablo Paolo Pascal Patrick Paul Pedro Peter Philip Philipp
        Philippe Pierre Rafael Rainer Ralf Ralph Ramón Raymond Reinhard René Ricardo Richard Robert Roberto
        Roger Roland Rolf Ronald Roy Rudolf Russell Ryan Samuel Santiago Scott Sean Sebastian Sergei Sergio
        Simon Stefan Stephen Steve Steven Sven Theo Theodor Thierry Thomas Tim Timothy Tobias Tom Tony Ulrich
        Uwe Victor Vincent Vladimir Walter Werner Wilhelm William Wolfgang Yusuf Zachary
    """,
    ("cyrillic", "f"): """
        Александра Алина Алла Анастасия Анна Валентина Валерия Вера Вероника Виктория Галина Дарья Диана Евгения
        Екатерина Елена Елизавета Зоя Инна Ирина Карина Кира Ксения Лариса Лидия Любовь Людмила Маргарита Марина
        Мария Надежда Наталия Наталья Нина Оксана Ольга Полина Раиса Светлана София Софья Тамара Татьяна Ульяна
        Юлия Яна
    """,
    ("cyrillic", "m"): """
        Александр Алексей Анатолий Андрей Антон Аркадий Артур Артём Борис Вадим Валентин Валерий Василий Виктор
        Виталий Владимир Владислав Вячеслав Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван
        Игорь Илья Кирилл Константин Леонид Максим Марк Матвей Михаил Никита Николай Олег Павел Пётр Роман
        Руслан Семён Сергей Станислав Степан Тимофей Фёдор Юрий Яков Ярослав
    """,
}
GENDERED = {name: group for group, names in GIVEN_NAMES.items() for name in names.split()}
# Titles that announce a surname.
TITLES = "Mr Mrs Ms Dr Herr Frau Monsieur Madame Mme Señor Señora Sr Sra Г-н Г-жа".split()
# What stands before a full name, also one that isn't listed. Behind Herr and Frau, a second
# capitalised word is mostly a common noun.
INTRODUCTIONS = [
    "name is", "Name:", "I am", "signed by", "Name ist", "ich heiße", "Ich heiße", "m'appelle", "me llamo", "Me llamo", "nombre es", "зовут",
    *(t for t in TITLES if t not in ("Herr", "Frau")),
]
# Given names that are also common words count only before a surname.
COMMON_WORDS = "Bill Frank Grace Mark Rose".split()
# Parts of which surrogate surnames are made, by script: beginnings, middles, ends. Women's
# Cyrillic surnames have endings of their own.
SURNAME_PARTS = {
    "latin": ("Al Bar Cor Den Fal Gar Hal Kel Lan Mar Nor Ros Sel Tor Wen".split(), "a be di en i lo mi or u ve".split(), "berg dale ford man mont ner ra son ton well".split()),
    "cyrillic f": ("Бар Вол Гор Дан Зар Кар Лоб Мор Нов Рос Сав Тар".split(), "а е и о у ад ел ин ол ор".split(), "ева ина кова нова ова ская".split()),
    "cyrillic": ("Бар Вол Гор Дан Зар Кар Лоб Мор Нов Рос Сав Тар".split(), "а е и о у ад ел ин ол ор".split(), "енко ин ич ко ов ский".split()),
}
CYRILLIC = re.compile("[Ѐ-ӿ]")
SURNAME = r"(?!(?:The|This|That|These|They|And|But|Der|Die|Und|Les|Los|Las)\b)[^\W\d_a-zà-ÿа-я][^\W\d_]+(?:-[^\W\d_]+)?"
CAPITALISED = re.compile(rf"\b{SURNAME}")
BETWEEN_HYPHENS = re.compile("[^-]+")


def any_of(words: list[str]) -> str:
    """A pattern for a choice of words that looks at each letter once."""
    ends = {first: [w[1:] for w in words if w[:1] == first] for first in sorted({w[0] for w in words if w})}
    choice = "|".join(re.escape(first) + any_of(rest) for first, rest in ends.items())
    return f"(?:{choice})" + "?" * ("" in words) if choice else ""


GIVEN = any_of([*GENDERED])
# Between given name and surname: initials, and words such as "van der".
BETWEEN = r"(?:[ ][^\W\d_]\.){0,2}[ ](?:(?:von|van|de|del|della|di|da|du|dos|la|der|den)[ ]){0,2}"
FULL_NAME = rf"{GIVEN}\b{BETWEEN}{SURNAME}"
PATTERN = re.compile(
    rf"""(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)
    |(?P<ip>(?<![\d.])(?:\d{{1,3}}\.){{3}}\d{{1,3}}(?![\d.]*\d))
    |(?P<phone>(?<![\w+])(?:\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d{{2,5}}(?:[ .-]?\d{{2,5}}){{1,4}}|\(\d{{2,4}}\)[ .-]?\d{{3,4}}[ .-]\d{{3,4}}|\d{{3}}[ .-]\d{{3}}[ .-]\d{{4}})(?!\d))
    |(?P<number>(?<![\w.-])(?:\d{{4}}[ -]?){{3}}\d{{1,7}}(?![\w-]))
    |(?P<iban>\b[A-Z]{{2}}\d{{2}}(?:[ ]?[A-Z0-9]{{4}}){{3,7}}(?:[ ]?[A-Z0-9]{{1,3}})?\b)
    |(?P<identity>(?<![\w-])\d{{3}}-\d{{2}}-\d{{4}}(?![\w-]))
    |\b(?P<given>{GIVEN})\b(?:{BETWEEN}(?!{FULL_NAME})(?P<surname>{SURNAME}))?
    |\b(?:{any_of(INTRODUCTIONS)}\.?[ ](?!{GIVEN}\b)|(?={any_of(COMMON_WORDS)}\b))(?P<first>{SURNAME}){BETWEEN}(?P<last>{SURNAME})
    |\b{any_of(TITLES)}\b\.?[ ](?!{FULL_NAME})(?:(?:von|van|de|der|la)[ ]){{0,2}}(?P<titled>{SURNAME})""",
    re.VERBOSE,
)
# Every entity holds a digit or an @, or a listed name, or follows a title or another introduction. Names also count inside of words, so
# this finds each text that PATTERN finds.
SIGNS = "|".join([r"\p{Nd}", "@", *GENDERED, *COMMON_WORDS, *TITLES, *INTRODUCTIONS])


def entities(text: str) -> Iterator[tuple[int, int, str, str]]:
    """(start, end, kind, value) of every entity in order; the parts of a name are entities of their own.

    A surname found anywhere in the text is also found where it stands alone.
    """
    found, surnames, given = [], set(), set()
    for m in PATTERN.finditer(text):
        for group, value in m.groupdict().items():
            if value:
                kind = "surname" if group in ("first", "last", "titled") else group
                found.append((*m.span(group), kind, value))
                if kind == "surname":
                    surnames.update([value, *(p for p in value.split("-") if p[:1].isupper())])
        if m["given"] and m["surname"]:
            given.add(m["given"])
    at, only_surnames = 0, surnames - given
    for start, end, kind, value in [*found, (len(text), len(text), "", "")]:
        for m in CAPITALISED.finditer(text, at, start) if surnames else ():
            for part in [m] if m[0] in surnames else BETWEEN_HYPHENS.finditer(text, *m.span()):
                if part[0] in surnames:
                    yield (*part.span(), "surname", part[0])
        if kind:
            yield start, end, "surname" if kind == "given" and value in only_surnames else kind, value
        at = end


def random_digits(key: bytes, *parts: str) -> Iterator[int]:
    """An endless stream of keyed pseudo-random bytes for one value."""
    turn = 0
    while True:
        yield from hmac.digest(key, "\x1f".join([*parts, str(turn)]).encode(), hashlib.sha256)
        turn += 1


def same_format(value: str, stream: Iterator[int]) -> str:
    """Other digits for digits and other letters of the same case for letters; zeros in front only where they were."""
    out = []
    for i, c in enumerate(value):
        r = next(stream) * 256 + next(stream)
        if c.isdigit():
            leading = c != "0" and not (i and value[i - 1].isdigit())
            out.append(str(1 + r % 9 if leading else r % 10))
        elif c.isalpha():
            out.append(chr((65 if c.isupper() else 97) + r % 26))
        else:
            out.append(c)
    return "".join(out)


def check_sum(digits: str) -> int:
    """Luhn sum modulo 10; valid card numbers have 0."""
    each = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in each) % 10


def surrogate(kind: str, value: str, key: bytes, attempt: int) -> str:
    """The ``attempt``-th draw for an entity. Later draws are longer, so they never run out."""
    stream = random_digits(key, kind, value, str(attempt))
    more = "".join(str(next(stream) % 10) for _ in range(attempt // 6))
    if kind == "given":
        names = GIVEN_NAMES[GENDERED[value]].split()
        ranked = sorted(names, key=lambda n: hmac.digest(key, n.encode(), hashlib.sha256))
        return ranked[(ranked.index(value) + 1) % len(ranked)]
    if kind == "surname":
        script = "latin" if not CYRILLIC.search(value) else "cyrillic f" if value.endswith(("а", "я")) else "cyrillic"
        first, middle, last = SURNAME_PARTS[script]
        parts = [first, *[middle] * (1 + attempt // 2), last]
        return "".join(p[(next(stream) * 256 + next(stream)) % len(p)] for p in parts)
    if kind == "email":
        name, _, domain = value.rpartition("@")
        host = same_format(domain.split(".")[0], random_digits(key, "host", domain))
        return f"{same_format(name, stream)}{more}@{host}.example.com"  # a domain that belongs to nobody
    if kind == "ip":
        lows = ((1, 9), (10, 90), (100, 155))
        sizes = [min(3, len(p) + attempt // 6) for p in value.split(".")]
        if attempt >= 24:  # hardly any address is left; there are always enough in the range kept for examples
            return "2001:db8::" + ":".join(f"{next(stream) * 256 + next(stream):x}" for _ in range(4))
        return ".".join(str(low + next(stream) % span) for low, span in (lows[n - 1] for n in sizes))
    if kind == "phone" and value.startswith("+"):
        code = re.match(r"\+\d{1,3}(?=\D)|\+\d", value)[0]
        return code + same_format(value[len(code) :], stream) + more
    if kind == "iban":
        return value[:2] + same_format(value[2:], stream) + more
    out = value[0] + same_format(value[1:], stream) + more if kind == "number" else same_format(value, stream) + more
    if kind == "number" and not check_sum(re.sub(r"\D", "", value)):
        for last in "0123456789":
            if not check_sum(re.sub(r"\D", "", out[:-1] + last)):
                return out[:-1] + last
    return out


def draw_distinct(found: DataFrame, key: bytes, tables: ScratchTables) -> DataFrame:
    """(kind, value, surrogate) for distinct entities (kind, value), without two surrogates alike."""
    schema = "kind string, value string, surrogate string"
    fixed = found.where("kind = 'given'")
    waiting, done, attempt = found.where("kind <> 'given'"), None, 0

    def draw(attempt: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                drawn = [surrogate(k, v, key, attempt) for k, v in zip(rows["kind"], rows["value"], strict=True)]
                yield rows.assign(surrogate=drawn)

        return run

    real = found.select("kind", F.col("value").alias("surrogate"))
    while True:
        drawn = tables.save(waiting.select("kind", "value").mapInPandas(draw(attempt), schema))
        best = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        free = best.join(real, ["kind", "surrogate"], "left_anti")
        if done is not None:
            free = free.join(done.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        new = tables.save(free.select("kind", "value", "surrogate"))
        done = new if done is None else done.unionAll(new)
        waiting = tables.save(drawn.join(new, ["kind", "value"], "left_anti").select("kind", "value"))
        attempt += 1
        if not waiting.limit(1).count():
            return done.unionAll(fixed.mapInPandas(draw(0), schema))


def may_have_entities(texts: pa.Array) -> np.ndarray:
    """A quick test that spares most texts the full search."""
    return np.asarray(pc.fill_null(pc.match_substring_regex(texts, SIGNS), False))


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates for personal data in ``text``, and the number of them, ``n_replaced``.

    Other columns are kept; one named n_replaced is replaced. Null and empty texts stay as they
    are. Only texts with personal data are moved between tasks.
    """
    tables = ScratchTables(docs.sparkSession, "surrogates")
    docs = docs.drop("n_replaced")
    names = docs.columns

    def split(with_data: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            row = TaskContext.get().partitionId() << 40
            for batch in batches:
                maybe = may_have_entities(batch["text"])
                each = [
                    [{"kind": k, "value": v} for k, v in dict.fromkeys((k, v) for *_, k, v in entities(t.as_py()))] if m else []
                    for t, m in zip(batch["text"], maybe, strict=True)
                ]
                chosen = [i for i, e in enumerate(each) if bool(e) == with_data]
                out = batch.take(pa.array(chosen, pa.int64()))
                if with_data:
                    rows = pa.array(np.arange(len(chosen)) + row)
                    kinds = pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())]))
                    out = pa.RecordBatch.from_arrays([*out.columns, rows, pa.array([each[i] for i in chosen], kinds)], names=[*names, "_row", "_found"])
                    row += len(chosen)
                yield out

        return run

    clean = docs.mapInArrow(split(False), docs.schema)
    entity = T.StructType([T.StructField("kind", T.StringType()), T.StructField("value", T.StringType())])
    marks = [T.StructField("_row", T.LongType()), T.StructField("_found", T.ArrayType(entity))]
    personal = tables.save(docs.mapInArrow(split(True), T.StructType([*docs.schema.fields, *marks])))
    each = personal.select("_row", F.inline("_found"))
    drawn = tables.save(draw_distinct(tables.save(each.select("kind", "value").distinct()), key, tables))
    by_row = each.join(drawn, ["kind", "value"]).groupBy("_row").agg(F.collect_list(F.struct("kind", "value", "surrogate")).alias("_drawn"))

    def substitute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, drawn in zip(batch["text"].to_pylist(), batch["_drawn"].to_pylist(), strict=True):
                known = {(d["kind"], d["value"]): d["surrogate"] for d in drawn}
                parts, at, count = [], 0, 0
                for start, end, kind, value in entities(text):
                    parts += [text[at:start], known[kind, value]]
                    at, count = end, count + 1
                texts.append("".join([*parts, text[at:]]))
                counts.append(count)
            columns = [pa.array(texts, pa.string()) if c == "text" else batch[c] for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], names=[*names, "n_replaced"])

    schema = T.StructType([*docs.schema.fields, T.StructField("n_replaced", T.LongType())])
    replaced = personal.drop("_found").join(by_row, "_row").select(*names, "_drawn").mapInArrow(substitute, schema)
    return clean.withColumn("n_replaced", F.lit(0).cast("long")).unionByName(replaced)
