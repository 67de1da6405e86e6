"""Surrogates for personal data and secrets in texts.

All work is DataFrame expressions. Mentions are found by patterns, reduced to
entities (the same address in other letters is one entity) and collected over
the whole corpus, each once. An entity's surrogate is drawn from a keyed hash.
Surrogates that two entities share, or that equal a real entity, are drawn
again, so different entities stay different and one entity has one surrogate in
all documents. A mention keeps its format: digits become digits, letters letters
of the same case, signs stay. Names get names of the same gender and script;
given names and surnames are entities of their own, so that a person mentioned
by surname alone is still the same person. Names are recognised by a title; the
same names without one are then replaced in the rest of the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.tables import read_corpus
from recspark.session import materialize

MASCULINE = ("Mr", "Sir", "Herr", "Señor", "Sr", "Don", "Monsieur", "Господин")
FEMININE = ("Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Doña", "Madame", "Mme", "Mlle", "Госпожа")
# Titles that tell no gender; several may follow each other, also before or after the others.
NEUTRAL = ("Dr", "Prof", "Doctor", "Professor", "Доктор", "Профессор")
GIVEN_NAMES = {
    "m latin": "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Leon Martin Noel Oscar Paul Simon Victor".split(),
    "f latin": "Alma Bella Clara Diana Emma Flora Greta Helena Ida Julia Laura Maria Nora Olivia Rosa Sofia".split(),
    "m cyrillic": "Антон Борис Вадим Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Степан Фёдор".split(),
    "f cyrillic": "Алла Вера Галина Дарья Елена Жанна Инна Ксения Лариса Мария Нина Ольга Полина Раиса София Юлия".split(),
}
SYLLABLES = {
    "latin": "ba del fin gar hol jen kas lor men nor pel rin sal tor vek win".split(),
    "cyrillic": "бар вол гор дан ков лин мар нов пет рин сав тор фил хар чер шан".split(),
}
# Inner signs belong to a name, a possessive 's does not.
NAME = r"\p{Lu}(?:\p{L}|['’-](?!s(?!\p{L}))(?=\p{L}))+"
TITLE = rf"(?:{'|'.join(MASCULINE + FEMININE + NEUTRAL)})\.?"
# Initials and particles stay as they are.
PARTICLE = r"(?:\p{Lu}\.|von|van|vom|zu|zur|der|den|de|del|della|di|da|du|la|le)"
BARE = rf"(?<!\p{{L}}){NAME}"
PATTERNS = {
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])",
    "email": r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "phone": r"\+[0-9]{1,3}[ .-]?\(?[0-9]{1,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])",
    "address": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "card": r"(?<![0-9])(?:[0-9]{4}[ -]?){3}[0-9]{1,7}(?![0-9])",
    # Numbers without a country code: groups of 3, 3 and 4 digits, an area code after 0, pairs after 0, and 8 with a code.
    "national": r"(?<![\p{L}\p{N}+.,/-])(?:(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}"
                r"|(?:\(0[1-9][0-9]{1,4}\) ?|0[1-9][0-9]{1,4}[ /-])[0-9]{3,8}(?:[ -][0-9]{2,5}){0,3}"
                r"|0[1-9](?:(?: [0-9]{2}){4}|(?:\.[0-9]{2}){4}|(?:-[0-9]{2}){4})"
                r"|8[ -]?\(?[0-9]{3}\)?[ -][0-9]{3}[ -][0-9]{2}[ -][0-9]{2})(?![\p{L}\p{N}])",
    "name": rf"(?<!\p{{L}})(?=\p{{Lu}}){TITLE}(?: {TITLE})* (?:{PARTICLE} )*{NAME}(?: (?:{PARTICLE} )*{NAME}){{0,3}}",
}
NUMBERS = "|".join(PATTERNS[kind] for kind in ("phone", "address", "card", "national"))
# Most places in a text are inside a word. There only a number can begin, or an e-mail address right behind another
# mention: one that begins earlier in the word has been found already. Other places are tried with all patterns.
BEGIN = r"(?:(?<![A-Za-z])|\G|(?=[0-9+]))"
ANY = rf"{BEGIN}(?:{PATTERNS['secret']}|{PATTERNS['email']}|(?=[0-9+(])(?:{NUMBERS})|{PATTERNS['name']})"


def text_array(values) -> str:
    return "array(" + ", ".join(f"'{v}'" for v in values) + ")"


def kind_of(mention: Column) -> Column:
    kind = F.lit("name")
    for name in reversed([k for k in PATTERNS if k != "name"]):
        kind = F.when(mention.rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    return kind


def name_kind(word: Column, given: Column, mention: Column) -> Column:
    script = F.when(word.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    gender = F.when(mention.rlike(rf"^(?:{TITLE} )*(?:{'|'.join(FEMININE)})\.? "), "f ").otherwise("m ")
    return F.when(given, F.concat(F.lit("given "), gender, script)).otherwise(F.concat(F.lit("surname "), script))


def entity_words(mention: Column) -> Column:
    """Entities of a mention: array<struct<kind, entity, word>>; a name has one for each word, titles and particles being ``kept``."""
    words = F.split(mention, " ")
    last = F.size(words) - 1
    name = F.transform(words, lambda w, k: F.when(
        w.rlike(f"^(?:{TITLE}|{PARTICLE})$"), F.struct(F.lit("kept").alias("kind"), w.alias("entity"), w.alias("word"))).otherwise(
        F.struct(name_kind(w, k < last, mention).alias("kind"), F.lower(w).alias("entity"), w.alias("word"))))
    number = kind_of(mention).isin("phone", "card", "national")
    other = F.when(number, F.regexp_replace(mention, "[^0-9]", "")).otherwise(F.lower(mention))
    return F.when(kind_of(mention) == "name", name).otherwise(
        F.array(F.struct(kind_of(mention).alias("kind"), other.alias("entity"), mention.alias("word"))))


CROWDED = 4  # attempts with a format of the same length
# 64 keyed bytes in hexadecimal, new ones for every attempt; place k (from 0) draws one of n.
DRAWS = "sha2(concat_ws('|', {secret}, kind, entity, attempt), 512)"
DRAW = "cast(conv(substr(draws, {place} % 64 * 2 + 1, 2), 16, 10) AS int) % {n}"


def refilled(entity: str) -> str:
    """Letters and digits drawn anew, other signs kept; the phone's country code and the domain's last label stay."""
    step = f"""CASE
        WHEN kind IN ('phone', 'national') AND k = 0 OR kind = 'email' AND k >= length(entity) - length(substring_index(entity, '.', -1)) THEN c
        WHEN kind = 'secret' THEN substr('0123456789abcdef', 1 + {DRAW.format(place='k', n=16)}, 1)
        WHEN c RLIKE '[0-9]' THEN cast({DRAW.format(place='k', n=10)} AS string)
        WHEN c RLIKE '\\\\p{{L}}' THEN substr('abcdefghijklmnopqrstuvwxyz', 1 + {DRAW.format(place='k', n=26)}, 1)
        ELSE c END"""
    same = f"array_join(transform(split({entity}, ''), (c, k) -> {step}), '')"
    more = f"transform(sequence({CROWDED + 1}, attempt), k -> {{}})"
    letters = more.format(f"substr('abcdefghijklmnopqrstuvwxyz', 1 + {DRAW.format(place='(7 * k)', n=26)}, 1)")
    digits = more.format(f"cast({DRAW.format(place='(7 * k)', n=10)} AS string)")
    # Short formats run out of free values where a corpus is full of them; they then grow with every attempt.
    return f"""CASE WHEN attempt <= {CROWDED} OR kind = 'secret' THEN {same}
        WHEN kind = 'email' THEN concat(array_join({letters}, ''), {same}) ELSE concat({same}, array_join({digits}, '')) END"""


def _octets() -> str:
    """Numbers of an address, each with as many digits as before; any numbers after some attempts."""
    low = f"if(attempt > {CROWDED}, 1, element_at(array(1, 10, 100), length(o)))"
    span = f"if(attempt > {CROWDED}, 255, element_at(array(9, 90, 156), length(o)))"
    return f"array_join(transform(split(entity, '[.]'), (o, k) -> cast({low} + {DRAW.format(place='k', n=span)} AS string)), '.')"


def _names() -> str:
    """Names from the lists; each further attempt adds a part, so there are always enough."""
    cases = []
    for kind, names in GIVEN_NAMES.items():
        cases.append(f"WHEN kind = 'given {kind}' THEN array_join(transform(sequence(0, attempt), k -> element_at({text_array(names)}, 1 + {DRAW.format(place='k', n=16)})), '-')")
    for kind, parts in SYLLABLES.items():
        cases.append(f"WHEN kind = 'surname {kind}' THEN initcap(array_join(transform(sequence(0, 2 + attempt), k -> element_at({text_array(parts)}, 1 + {DRAW.format(place='k', n=16)})), ''))")
    return " ".join(cases)


SURROGATE = f"CASE WHEN kind = 'address' THEN {_octets()} {_names()} ELSE {refilled('entity')} END"


def surrogate_table(entities: DataFrame, secret: str) -> DataFrame:
    """One surrogate for every distinct (kind, entity), different from all others and from all entities."""
    literal = "'" + secret.replace("\\", "\\\\").replace("'", "\\'") + "'"
    entities = materialize(entities.distinct().withColumn("attempt", F.lit(0)), "entities")
    real = entities.select("kind", F.col("entity").alias("taken"))
    settled, waiting = None, entities
    while True:
        drawn = waiting.withColumn("draws", F.expr(DRAWS.format(secret=literal))).withColumn("surrogate", F.expr(SURROGATE)).drop("draws")
        drawn = materialize(drawn, "surrogates")
        # The first by name keeps a surrogate that several drew, unless it was given before or is real.
        winners = drawn.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity"))
        winners = winners.join(real, (winners.kind == real.kind) & (F.lower("surrogate") == F.col("taken")), "left_anti")
        if settled is not None:
            winners = winners.join(settled.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        good = drawn.join(winners, ["kind", "surrogate", "entity"], "left_semi").select("kind", "entity", "surrogate")
        settled = materialize(good if settled is None else settled.union(good), "surrogates")
        waiting = drawn.join(settled.select("kind", "entity"), ["kind", "entity"], "left_anti").select(
            "kind", "entity", (F.col("attempt") + 1).alias("attempt"))
        waiting = materialize(waiting, "entities")
        if waiting.isEmpty():
            return settled


def in_format(mention: str, surrogate: str) -> str:
    """The surrogate's letters and digits in the mention's signs and case."""
    # A surrogate that had to grow has its further letters in front, or its further digits behind.
    further = f"greatest(0, length({surrogate}) - length({mention}))"
    letter = f"substr({surrogate}, k + 1 + {further}, 1)"
    front = f"substr({surrogate}, 1, {further})"
    letters = f"if({mention} = upper({mention}), upper({front}), {front}) || array_join(transform(split({mention}, ''), (c, k) -> if(c = upper(c) AND c != lower(c), upper({letter}), {letter})), '')"
    # Phones and cards are numbers: digit k of the mention takes digit k of the surrogate.
    digits = f"""aggregate(split({mention}, ''), struct('' AS text, 1 AS k),
        (a, c) -> if(c RLIKE '[0-9]', struct(concat(a.text, substr({surrogate}, a.k, 1)) AS text, a.k + 1 AS k), struct(concat(a.text, c) AS text, a.k AS k)),
        a -> concat(a.text, substr({surrogate}, a.k)))"""
    return f"CASE WHEN kind IN ('phone', 'card', 'national') THEN {digits} WHEN kind IN ('secret', 'email') THEN {letters} ELSE {surrogate} END"


def renamed_words(text: Column, names: Column) -> Column:
    """Struct of the text with the names of a map replaced, also before a genitive s, and their number."""
    words = F.regexp_extract_all(text, F.lit(BARE), F.lit(0))
    stem = lambda w: F.regexp_replace(w, "s$", "")
    new = lambda w: F.coalesce(F.element_at(names, w), F.when(w.endswith("s"), F.concat(F.element_at(names, stem(w)), F.lit("s"))))
    pieces = F.zip_with(F.split(text, BARE, -1), words, lambda gap, w: F.concat(gap, F.coalesce(new(w), w, F.lit(""))))
    return F.struct(F.array_join(pieces, "").alias("text"), F.size(F.filter(words, lambda w: new(w).isNotNull())).alias("n"))


def with_surrogates(docs: DataFrame, secret: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts with every detected entity replaced: (key, text, n_entities).

    Detected are e-mail addresses, phone numbers with a country code or in common
    national forms, IPv4 addresses, card numbers, hexadecimal secrets, names of up
    to four words after a title, and the words of these names wherever else the
    same text has them. Other text is untouched. The same ``secret`` gives the same surrogates again for
    the same corpus. Null texts stay null. Rows keep their number, also those
    with null or repeated keys.
    """
    found = F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0))
    # The search costs more than all else, so it is done once and its finds are written beside the texts.
    # A row of its own for every text, as keys may repeat.
    searched = materialize(docs.select(F.col(key).alias("id"), F.col(text).alias("text"), found.alias("mentions"),
                                       F.monotonically_increasing_id().alias("row")), "searched")
    has = F.coalesce(F.size("mentions") > 0, F.lit(False))
    marked = searched.where(has)
    mentions = materialize(marked.select(F.explode("mentions").alias("mention")).distinct(), "mentions")
    words = mentions.select("mention", F.posexplode(entity_words(F.col("mention"))).alias("place", "e")).select("mention", "place", "e.*")
    table = surrogate_table(words.where("kind != 'kept'").select("kind", "entity"), secret)
    renamed = words.join(table, ["kind", "entity"], "left").withColumn(
        "new", F.when(F.col("kind") == "kept", F.col("word")).otherwise(F.expr(in_format("mention", "surrogate"))))
    renamed = materialize(renamed.select("mention", "place", "kind", "word", "new"), "renamed")
    # A name in the spelling of its mention, in capitals, and with one capital.
    spellings = F.array(F.struct("word", "new"), F.struct(F.upper("word").alias("word"), F.upper("new").alias("new")),
                        F.struct(F.initcap("word").alias("word"), F.col("new")))
    names = renamed.where("kind RLIKE '^(given|surname)'").select("mention", F.explode(spellings).alias("s")).select("mention", "s.*")
    renamed = renamed.groupBy("mention").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("place", "new"))), lambda x: x["new"]), " ").alias("new"))
    said = marked.select("row", F.explode(F.array_distinct("mentions")).alias("mention"))
    looked_up = said.join(renamed, "mention").groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("mention", "new"))).alias("new"))
    known = said.join(names, "mention").groupBy("row", "word").agg(F.min("new").alias("new"))
    known = known.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("word", "new"))).alias("names"))
    gaps = F.transform(F.split("text", ANY, -1), lambda gap: F.when(
        F.col("names").isNull(), F.struct(gap.alias("text"), F.lit(0).alias("n"))).otherwise(renamed_words(gap, F.col("names"))))
    pieces = F.zip_with("gaps", "mentions", lambda gap, m: F.concat(gap["text"], F.when(m.isNull(), "").otherwise(F.element_at("new", m))))
    changed = marked.join(looked_up, "row").join(known, "row", "left").withColumn("gaps", gaps).select(
        "id", F.array_join(pieces, "").alias("text"),
        (F.size("mentions") + F.aggregate("gaps", F.lit(0), lambda n, gap: n + gap["n"])).alias("n_entities"))
    return searched.where(~has).select("id", "text", F.lit(0).alias("n_entities")).union(changed).toDF(key, text, "n_entities")


def document_surrogates(spark: SparkSession, data_dir: str, secret: str = "surrogates") -> DataFrame:
    """Every document with surrogates in place of personal data and secrets."""
    return with_surrogates(read_corpus(spark, data_dir, "documents"), secret)
