"""Personal data replaced by made-up data of the same kind.

E-mail addresses, phone numbers, payment cards, bank accounts, social security
numbers, network addresses, secrets in assignments and names after a title are
found by pattern, and each gets a replacement derived from a secret key. Equal entities get equal replacements
wherever they occur, different ones different replacements, and none is a value
found in the texts. Lengths, punctuation, letter case, script, a title's gender, country
codes and valid check digits are kept, so texts stay natural.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import materialize
from tidewater.tables import read_table

OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
# Hyphens and apostrophes belong to a name (O'Neil, Smith-Jones), an 's after it doesn't.
NAME_WORD = r"\p{Lu}(?:[\p{L}\p{M}]|['’-](?!s(?!\p{L}))(?=\p{L}))+"
# Titles that tell a person's gender, in the languages and scripts covered.
MALE_TITLES = ("Mr", "MR", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Господин", "Κύριος")
FEMALE_TITLES = ("Mrs", "MRS", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "Κυρία")
OTHER_TITLES = ("Dr", "Prof", "Professor")
TITLES = "|".join(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES)
KINDS = {
    "email": r"[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "phone": (r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{4}(?!\d)|\+\d{1,3}[ .-]?\d{1,2}(?:[ .-]?\d{2}){4}(?!\d)"
              r"|\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-])"),
    "account": r"(?<![\p{L}\d])[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?(?![\p{L}\d])",
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "address6": (r"(?<![\p{L}\d:])(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
                 r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\p{L}\d:])"),
    "address": rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)",
    "secret": r"""(?<=(?i:token|secret|password|api_key)\s{0,1}[=:]\s{0,1}["'])[^"'\s]{8,}(?=["'])"""
              r"""|(?<=(?i:token|secret|password|api_key)=)(?=[^"'\s&;,]*\d)[^"'\s&;,]{8,}""",
    "person": rf"(?<!\p{{L}})(?:{TITLES})\.? {NAME_WORD}(?: {NAME_WORD})?",
}
PATTERN = "|".join(KINDS.values())
# What every entity has somewhere; most texts have none of it and are passed over quickly.
HINT = rf"""[0-9@]|[=:]\s?["']|(?:{TITLES})\.? \p{{Lu}}"""

# Made-up names: given names by script and gender, and syllables that surnames are made of.
GIVEN = {
    "Latin": {"male": "Adam Ben Carl David Emil Felix Hugo Jonas Leo Martin Oscar Paul Simon Theo Victor".split(),
              "female": "Alice Clara Diana Emma Flora Greta Helen Irene Julia Laura Maria Nora Rosa Sara Vera".split()},
    "Cyrillic": {"male": "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Леонид Максим".split(),
                 "female": "Алла Вера Галина Дарья Елена Жанна Ирина Лидия Мария Нина".split()},
    "Greek": {"male": "Άγγελος Γιώργος Δημήτρης Κώστας Λεωνίδας Μάνος Νίκος Πέτρος".split(),
              "female": "Άννα Βασιλική Δήμητρα Ελένη Ιωάννα Κατερίνα Μαρία Σοφία".split()},
}
SYLLABLES = {
    "Latin": "ba bel cor dan del far gor han kel lan mar mil nor pel ran ros sel tar ven wil".split(),
    "Cyrillic": "ба вел гор дан зар кал лев мор нов пол рам сел тар фед чер шим".split(),
    "Greek": "βα γαλ δαν ζαρ καλ λαμ μαν νικ παπ ραλ σαρ ταλ φιλ χαρ".split(),
}


def _pick(words: list[str], *seed: Column) -> Column:
    return F.get(F.array(*map(F.lit, words)), F.pmod(F.xxhash64(*seed), F.lit(len(words))).cast("int"))


CYRILLIC = "абвгдежзиклмнопрстуфхцчшщэюя"


def _scrambled(value: Column, seed: Column, letters: int = 26) -> Column:
    """``value`` with every digit and letter replaced by another of its kind."""
    def other(c: Column, i: Column) -> Column:
        n = F.xxhash64(seed, i)
        letter = F.pmod(n, F.lit(letters)).cast("int")
        cyrillic = F.substr(F.lit(CYRILLIC), letter + 1, F.lit(1))
        return (F.when(c.rlike("[0-9]"), F.pmod(n, F.lit(10)).cast("string"))
                .when(c.rlike(r"\p{IsCyrillic}"), F.when(c.rlike(r"\p{Lu}"), F.upper(cyrillic)).otherwise(cyrillic))
                .when(c.rlike(r"\p{Lu}"), F.char(letter + 65)).when(c.rlike(r"\p{L}"), F.char(letter + 97)).otherwise(c))

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _luhn(digits: Column) -> Column:
    """The check sum of a card number, a multiple of ten for a valid one."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda a, x: a + x)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(value: Column, seed: Column) -> Column:
    """Keeps the first digit, which names the network, and sets the last one to make the number valid."""
    body = F.concat(F.left(value, F.lit(1)), _scrambled(F.substr(value, F.lit(2), F.length(value) - 2), seed))
    return F.concat(body, F.pmod(-_luhn(F.concat(_digits(body), F.lit("0"))), F.lit(10)).cast("string"))


def _mod97(account: Column) -> Column:
    """The remainder that an international account number's check digits set to one."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda a, c: F.when(
        c.rlike("[0-9]"), (a * 10 + F.ascii(c) - 48) % 97).otherwise((a * 100 + F.ascii(c) - 55) % 97))


def _account(value: Column, seed: Column) -> Column:
    """Keeps the country and sets the check digits to make the number valid."""
    country, rest = F.left(value, F.lit(2)), _scrambled(F.substr(value, F.lit(5)), seed)
    return F.concat(country, F.lpad((98 - _mod97(F.concat(country, F.lit("00"), rest))).cast("string"), 2, "0"), rest)


def _names(person: Column) -> Column:
    """The names after a title, each led by its role: ``family`` for the last one, the title's gender for others. Names in capitals count as written with one."""
    words = F.split(person, " ")
    title = F.regexp_replace(F.get(words, F.lit(0)), r"\.", "")
    gender = F.when(title.isin(*MALE_TITLES), "male").when(title.isin(*FEMALE_TITLES), "female").otherwise("either")
    return F.transform(F.slice(words, F.lit(2), F.size(words) - 1), lambda w, i: F.concat_ws(
        " ", F.when(i == F.size(words) - 2, "family").otherwise(gender), F.when(w == F.upper(w), F.initcap(w)).otherwise(w)))


def _name(value: Column, seed: Column, attempt: int) -> Column:
    """Another name of the same role and script. Later attempts draw longer ones, so names never run out."""
    role = F.substring_index(value, " ", 1)
    out = None
    for script, syllables in SYLLABLES.items():
        made = lambda count: F.initcap(F.concat(*(_pick(syllables, seed, F.lit(k)) for k in range(count))))
        men, women = GIVEN[script]["male"], GIVEN[script]["female"]
        given = F.when(role == "male", _pick(men, seed)).when(role == "female", _pick(women, seed)).otherwise(_pick(men + women, seed))
        name = F.when(role == "family", made(3 + attempt)).otherwise(F.concat_ws("-", given, made(1 + attempt)) if attempt else given)
        out = name if out is None else F.when(value.rlike(rf"\p{{Is{script}}}$"), name).otherwise(out)
    return F.concat_ws(" ", role, out)


def surrogate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """The replacement of an entity; short e-mail addresses and secrets get longer when many attempts found none free."""
    drawn = F.sha2(F.concat_ws("|", F.lit(key), kind, F.lit(attempt), value), 256)
    longer = F.concat(F.lit("x" * max(0, attempt - 4)), value)
    top = F.regexp_extract(value, r"\.[^.]*$", 0)
    code = F.regexp_extract(value, r"^\+\d{1,3}", 0)
    octets = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (F.pmod(F.xxhash64(drawn, i), F.lit(254)) + 1).cast("string")), ".")
    return (F.when(kind == "email", F.concat(_scrambled(F.left(longer, F.length(longer) - F.length(top)), drawn), top))
            .when(kind == "phone", F.concat(code, _scrambled(F.substr(value, F.length(code) + 1), drawn)))
            .when(kind == "card", _card(value, drawn)).when(kind == "address", octets)
            .when(kind == "account", _account(value, drawn)).when(kind == "address6", _scrambled(value, drawn, letters=6))
            .when(kind == "social", _scrambled(value, drawn))
            .when(kind == "name", _name(value, drawn, attempt))
            .when(value.rlike("^[0-9A-Fa-f]+$"), _scrambled(longer, drawn, letters=6)).otherwise(_scrambled(longer, drawn)))


def assign(entities: DataFrame, key: str) -> DataFrame:
    """A replacement for each of the distinct ``entities`` (kind, value), no two alike and none of them an entity.

    Those whose replacement is taken draw again until all have their own.
    """
    taken, done, left, attempt = entities.select(F.col("value").alias("surrogate")), None, entities, 0
    while True:
        drawn = left.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), key, attempt))
        drawn = drawn.join(taken.withColumn("used", F.lit(True)), "surrogate", "left")
        first = F.row_number().over(Window.partitionBy("surrogate").orderBy("value")) == 1
        drawn = materialize(drawn.withColumn("own", first & F.col("used").isNull()).drop("used"), "surrogates")
        own = drawn.where("own").select("value", "surrogate")
        done = own if done is None else done.unionByName(own)
        left = drawn.where("not own").select("kind", "value")
        if left.isEmpty():
            return done
        taken, attempt = taken.union(own.select("surrogate")), attempt + 1


def assign_people(entities: DataFrame, key: str) -> DataFrame:
    """Like ``assign``, with persons put together from replaced names, so that a name is the same in all mentions."""
    people = entities.where("kind = 'person'").select("value", F.posexplode(_names(F.col("value"))).alias("place", "name"))
    names = people.select(F.lit("name").alias("kind"), F.col("name").alias("value")).distinct()
    mapping = assign(materialize(entities.where("kind != 'person'").unionByName(names), "names"), key)
    other = mapping.select(F.col("value").alias("name"), F.substring_index("surrogate", " ", -1).alias("other"))
    word = F.get(F.split("value", " "), F.col("place") + 1)
    written = F.when(word == F.upper(word), F.upper("other")).otherwise(F.col("other"))
    parts = F.array_sort(F.collect_list(F.struct("place", written.alias("other"))))
    persons = people.join(other, "name").groupBy("value").agg(parts.alias("parts")).select("value", F.concat_ws(
        " ", F.substring_index("value", " ", 1), F.col("parts.other")).alias("surrogate"))
    return mapping.unionByName(persons)


def replace_private(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``, the number of places changed.

    All other columns and all rows are kept, repeated rows and null ids
    included; null and empty texts stay as they are. Numbers that fail their check sum aren't cards or accounts.
    """
    text = F.col("text")
    found = docs.withColumn("_found", F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))))
    found = materialize(found, "entities")
    with_entities = found.where(F.size("_found") > 0).withColumn("_key", F.xxhash64("text"))
    values = with_entities.select("_key", F.explode(F.array_distinct("_found")).alias("value"))
    kind = F.coalesce(*(F.when(F.col("value").rlike(f"^(?:{p})$"), name) for name, p in KINDS.items() if name != "secret"), F.lit("secret"))
    entities = values.select("value").distinct().withColumn("kind", kind)
    valid = (F.col("kind") != "card") | (_luhn(_digits(F.when(F.col("kind") == "card", F.col("value")))) % 10 == 0)
    valid &= (F.col("kind") != "account") | (_mod97(F.when(F.col("kind") == "account", F.col("value"))) == 1)
    # A secret of signs alone, such as a row of asterisks, is masked already.
    valid &= (F.col("kind") != "secret") | F.col("value").rlike(r"[0-9\p{L}]")
    mapping = assign_people(materialize(entities.where(valid), "entities"), key)
    # One small map per distinct text; texts are never gathered by what they mention.
    maps = (values.distinct().join(mapping, "value").groupBy("_key")
            .agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("_map")))
    changed = with_entities.join(maps, "_key", "left").withColumns({
        "text": F.array_join(F.zip_with(F.split("text", PATTERN), "_found", lambda piece, m: F.concat(
            piece, F.coalesce(F.try_element_at("_map", m), m, F.lit("")))), ""),
        "n_replaced": F.size(F.filter("_found", lambda m: F.try_element_at("_map", m).isNotNull())).cast("bigint")})
    columns = [c for c in docs.columns if c != "n_replaced"] + ["n_replaced"]
    same = found.where(F.coalesce(F.size("_found"), F.lit(0)) <= 0).withColumn("n_replaced", F.lit(0).cast("bigint"))
    return changed.select(*columns).unionByName(same.select(*columns))


def run_surrogates(spark: SparkSession, data_dir: str, key: str = "tidewater") -> DataFrame:
    """All documents with personal data replaced. Pass a secret ``key`` for texts that leave the house."""
    return replace_private(read_table(spark, data_dir, "documents").select("doc_id", "text"), key)
