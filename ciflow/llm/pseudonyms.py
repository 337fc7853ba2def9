"""Personal data replaced by surrogates of the same kind.

A surrogate follows from a secret key and the entity alone, so every mention of
an entity, in any document, gets the same one.  It keeps the entity's format:
digits stay digits, a card number that passes its check still does, and a given
name is replaced by one of the same gender and script.  Surrogates that two
entities share, or that are themselves found in the corpus, are drawn again.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import secrets
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ciflow.llm.common import bounded_slices, column_texts, read_table, settle

# Given names by script and gender, which replace others.
GIVEN_NAMES = {
    "latin-f": "Anna Maria Julia Laura Sarah Emma Sophie Claudia Katharina Isabel Carmen Charlotte Margaret Elizabeth Patricia "
               "Jennifer Barbara Susanne Camille Beatriz".split(),
    "latin-m": "James Robert Michael William David Thomas Peter Stefan Wolfgang Pierre Antoine Philippe Carlos Miguel Javier "
               "Alejandro Richard Joseph Matthias Benjamin".split(),
    "cyrillic-f": "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Юлия".split(),
    "cyrillic-m": "Иван Сергей Алексей Дмитрий Андрей Михаил Николай Владимир Павел Виктор".split(),
}
# More given names, by which people are found too.  Names that mostly mean places or things are left to their context.
MORE_GIVEN_NAMES = {
    "latin-f": """Mary Linda Susan Jessica Karen Lisa Nancy Betty Sandra Ashley Kimberly Emily Donna Michelle Carol Amanda Melissa
        Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Shirley Brenda Pamela Nicole Samantha Katherine Christine Debra
        Rachel Carolyn Janet Catherine Heather Diane Ruth Julie Olivia Joyce Kelly Lauren Christina Joan Evelyn
        Judith Megan Andrea Cheryl Hannah Jacqueline Martha Gloria Teresa Ann Anne Sara Frances Kathryn Janice Jean Abigail
        Alice Judy Sophia Denise Amber Doris Marilyn Danielle Beverly Isabella Theresa Diana Natalie Brittany Charlotte Marie Kayla
        Alexis Lori Jane Helen Ellen Lucy Chloe Amelia Ursula Monika Petra Sabine Renate Helga Karin Brigitte Ingrid Erika Christa
        Heike Gisela Angelika Birgit Anja Katrin Silke Greta Lena Lea Mia Johanna Franziska Nathalie Isabelle Sylvie Françoise
        Monique Valérie Céline Élodie Aurélie Hélène Chantal Margaux Manon Juliette Léa Inès Ana Lucía Sofía Marta Pilar Dolores
        Josefa Rosa Cristina Francisca Antonia Elena Raquel Silvia Rocío Beatriz Inés Giulia Chiara Francesca Valentina
        Paola Giovanna Lucia Agnieszka Katarzyna Małgorzata Joanna Ewa Magdalena Zofia Fatima Aisha Priya Mei Yuki Sakura Ingeborg
        Astrid Freja Sigrid Maja Fernanda Gabriela Mariana Camila Daniela Alejandra Ximena Ayşe Zeynep Elif""".split(),
    "latin-m": """John Charles Christopher Daniel Matthew Anthony Donald Steven Paul Andrew Joshua Kenneth Kevin Brian George Timothy
        Ronald Edward Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Samuel Gregory
        Alexander Frank Patrick Raymond Jack Dennis Jerry Tyler Aaron Jose Adam Nathan Henry Douglas Zachary Kyle Noah Ethan Jeremy
        Walter Keith Roger Terry Sean Gerald Carl Harold Dylan Arthur Lawrence Jesse Bryan Billy Bruce
        Gabriel Joe Logan Alan Juan Albert Willie Elijah Wayne Randy Vincent Roy Ralph Bobby Russell Bradley Philip Eugene
        Simon Oliver Harry Oscar Leo Max Felix Hans Klaus Jürgen Günter Horst Werner Helmut Dieter Manfred Heinz Uwe Bernd Karl
        Andreas Michel Jean Jacques André Bernard Alain François Philippe Nicolas Julien Laurent Olivier Éric Louis Hugo Luc René
        José Antonio Manuel Francisco Luis Jesús Ángel Pablo Pedro Diego Fernando Jorge Alberto Sergio Rafael Ramón Enrique Raúl
        Andrés Marco Giuseppe Giovanni Luigi Mario Luca Matteo Alessandro Lorenzo Francesco João Paulo Tiago Piotr Krzysztof Andrzej
        Tomasz Jan Marek Paweł Jakub Mohammed Muhammad Mohamed Ahmed Ali Omar Hassan Hussein Ibrahim Yusuf Mehmet Mustafa Raj Amit
        Rahul Sanjay Wei Hiroshi Kenji Takashi Lars Erik Sven Olaf Bjørn Magnus Henrik Jens""".split(),
    "cyrillic-f": """Александра Анастасия Валентина Валерия Вера Виктория Галина Дарья Евгения Елизавета Зоя Инна Кристина Ксения Лариса
        Людмила Марина Маргарита Надежда Нина Оксана Полина Раиса София Софья Тамара Яна Олена Наталія Тетяна Оксана""".split(),
    "cyrillic-m": """Александр Анатолий Антон Аркадий Артём Борис Вадим Валентин Валерий Василий Виталий Вячеслав Геннадий Георгий
        Григорий Даниил Денис Евгений Егор Игорь Илья Кирилл Константин Леонид Максим Никита Олег Пётр Роман Станислав Степан Фёдор
        Юрий Ярослав Олександр Сергій Андрій Микола Володимир""".split(),
    "greek-f": "Ελένη Κατερίνα Βασιλική Σοφία Αγγελική Γεωργία Δήμητρα Ιωάννα Χριστίνα Αναστασία".split(),
    "greek-m": "Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης Βασίλης Χρήστος Αλέξανδρος Θανάσης Μιχάλης".split(),
}
GIVEN_NAMES |= {"greek-f": "Μαρία Άννα Ευαγγελία Παρασκευή Ειρήνη".split(), "greek-m": "Γιώργος Ιωάννης Σπύρος Ανδρέας Στέφανος".split()}
KIND_OF_NAME = {name: kind for table in (MORE_GIVEN_NAMES, GIVEN_NAMES) for kind, names in table.items() for name in names}
SYLLABLES = {
    "latin": "bar den fel gar hol kin lam mer nor pel ros sten tav vel win zor".split(),
    "cyrillic": "бар вен гор дом зим кал лев мар ник пет рож сок тар фед хол чер".split(),
    "greek": "βαρ γαλ δελ ζαν θαλ καρ λεμ μαν νικ παπ ραλ σαρ ταλ φιλ χαλ ψαρ".split(),
    "han": "安 博 晨 德 恩 芳 光 海 佳 凯 兰 明 宁 平 思 文".split(),
}
ENDINGS = {"latin": "son", "cyrillic": "ов", "greek": "ίδης", "han": ""}

# A person's name: capitalised words and initials in a row, on one line.
CAPITAL = "A-ZÀ-ÖØ-ÞĀĆČĎĐĒĘĚĞĢĪİĶŁĻŃŇŌŐŒŘŚŞŠŤŪŮŰŹŻŽΆΈ-ΏΑ-ΫЀ-Я"
NAME_WORD = rf"[{CAPITAL}][\w'’-]*\w"
NAME_WORDS = re.compile(NAME_WORD)
IN_WORD = r"(?<!\w)(?<!\w['’-])"  # a long word joined by dashes is looked at from its start only
FULL_NAME = re.compile(rf"{IN_WORD}{NAME_WORD}(?: (?:[{CAPITAL}]\.|(?:van|von|de|der|den|di|da|del|la|bin|al)\b|{NAME_WORD}))* {NAME_WORD}")
# What announces a name of one to three words, known or not: titles, fields of a record or letter, closings of a letter.
TITLE = (r"\b(?:Mr|Mrs|Ms|Miss|Mx|Dr|Prof|Professor|Sir|Herrn?|Frau|Monsieur|Madame|Mme|Mlle|Señora?|Sra?|Signora?|Doña|"
         r"[Гг]осподин|[Гг]оспожа|[Гг]-н|[Гг]-жа|Κύριος|Κυρία)\b\.? ")
FIELD = (r"(?<![^\s\"'{,;|>])(?=[^\W\d_])(?i:(?:full |first |last |given |family |contact |customer |patient )?name|author|signed(?: by)?|"
         r"vorname|nachname|nom|prénom|nombre|apellidos?|имя|фамилия|όνομα)[\"']?[ \t]*[:=][ \t]*[\"']?")
CLOSING = (r"(?i:\b(?:regards|sincerely|yours truly|yours faithfully|best wishes|cheers|grüßen|grüße|cordialement|saludos|atentamente|"
           r"с уважением)),?[ \t]*\r?\n\s*")
SHORT_NAME = rf"(?P<name>{NAME_WORD}(?: (?:[{CAPITAL}]\.|{NAME_WORD})){{0,2}})"
ANNOUNCED = re.compile(rf"(?<!\w)(?=[^\W\d_])(?:{TITLE}|{CLOSING}){SHORT_NAME}")
NAMED_FIELD = re.compile(FIELD + SHORT_NAME)
HAN_NAME = re.compile("([王李张刘陈杨黄赵吴周徐孙马朱胡郭何高林罗郑梁谢宋唐许韩冯邓曹彭曾肖田董袁潘于蒋蔡余杜叶程苏魏吕丁任沈姚卢姜崔钟谭陆汪范金石廖贾夏韦付方白邹孟熊秦邱江尹薛闫段雷侯龙史陶黎贺顾毛郝龚邵万钱严武戴莫孔向汤]"
                      "[\u4e00-\u9fff]{0,2}?)(?:先生|女士|小姐|教授|医生|老师)")

PATTERNS = {
    "ip": re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)"),
    "card": re.compile(r"(?<![\w.-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\w-])"),
    "iban": re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
    "phone": re.compile(r"(?<![\w+.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3,4}[ .-]?\d{4}(?!\w)"
                        r"|(?<![\w+.])\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}(?!\w)"),
    "ssn": re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
}
DIGITS = re.compile(r"\d")
# An address is found from its @, so that a long run of letters is read once.
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
LOCAL_SIGNS = "._%+-"
LOCAL_PART = string.ascii_letters + string.digits + LOCAL_SIGNS


def emails(text: str) -> Iterator[tuple[int, int]]:
    """The spans of all e-mail addresses."""
    end, at = 0, text.find("@")
    while at >= 0:
        head = text[end:at]
        local = head[len(head.rstrip(LOCAL_PART)) :].lstrip(LOCAL_SIGNS)
        domain = DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield at - len(local), domain.end()
        end = domain.end() if domain else at + 1
        at = text.find("@", end)


def starts_field(text: str, at: int) -> bool:
    """Whether a field name may start at ``at``: at the start of a line, after a quote or a separator."""
    while at and text[at - 1] in " \t":
        at -= 1
    return not at or text[at - 1] in "\n\"'{,;|>"


def script_of_name(name: str) -> str:
    first = ord(name[0])
    return "han" if first >= 0x3400 else "cyrillic" if first >= 0x400 else "greek" if first >= 0x370 else "latin"


def people(text: str) -> list[tuple[int, int, str, str]]:
    """The parts of people's names: what a given name or its context tells, and every other mention in the text."""
    names: dict[str, str] = {}
    for m in FULL_NAME.finditer(text):
        words = NAME_WORDS.findall(m[0])
        start = next((i for i, word in enumerate(words[:-1]) if word in KIND_OF_NAME), None)
        if start is not None:  # further given names may follow, then one family name, or two joined by a particle
            end = start + 1
            while end < len(words) - 1 and words[end] in KIND_OF_NAME:
                end += 1
            names |= {word: KIND_OF_NAME[word] for word in words[start:end]}
            names.setdefault(words[end], script_of_name(words[end]))
    fields = [m for m in NAMED_FIELD.finditer(text) if starts_field(text, m.start())]
    for m in [*ANNOUNCED.finditer(text), *fields]:
        words = NAME_WORDS.findall(m["name"])
        if m.re is NAMED_FIELD and len(words) == 1 and words[0] not in KIND_OF_NAME:
            continue  # things have names too
        for word in words:
            names.setdefault(word, KIND_OF_NAME.get(word, script_of_name(word)))
    han = {m[1] for m in HAN_NAME.finditer(text)} if not text.isascii() else set()
    found = [(*m.span(1), "han", m[1]) for m in HAN_NAME.finditer(text)] if han else []
    for name in han:  # a family name alone is an everyday word elsewhere
        if len(name) > 1:
            found += [(*m.span(), "han", name) for m in re.finditer(name, text)]
    if names:
        found += [(*m.span(), names[m[0]], m[0]) for m in re.finditer(r"\b(?:" + "|".join(
            map(re.escape, sorted(names, key=len, reverse=True))) + r")\b", text)]
    return found


def entities(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, identity) of what is found, in order and not overlapping.

    Different ways to write an entity have one identity.  A person is two
    entities, given and family name, so relatives keep a name in common.
    """
    found = people(text) + [(start, end, "email", text[start:end].lower()) for start, end in emails(text)]
    for kind, pattern in PATTERNS.items() if DIGITS.search(text) else ():  # that plain search settles most texts
        for m in pattern.finditer(text):
            if kind == "ip":
                found.append((*m.span(), kind, m[0]))
            else:
                found.append((*m.span(), kind, re.sub(r"[^0-9A-Z]", "", m[0])))
    kept, end = [], 0
    for entity in sorted(found, key=lambda x: (x[0], -x[1])):
        if entity[0] >= end:
            kept.append(entity)
            end = entity[1]
    return kept


def _checks_out(digits: str) -> bool:
    """The check that card numbers pass (Luhn)."""
    doubled = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0


def surrogate(secret: bytes, kind: str, identity: str, attempt: int) -> str:
    """The identity that replaces another one; the next attempt gives a different one."""
    seed = hmac.new(secret, f"{kind}:{identity}:{attempt}".encode(), hashlib.sha512).digest()
    draws = iter(int.from_bytes(seed, "big") // 10 ** (2 * i) for i in range(10_000))

    def letter(old: str) -> str:
        draw = next(draws) or len(identity)
        if old.isdigit():
            return str(draw % 10)
        if old.isascii() and old.isalpha():
            return chr((65 if old.isupper() else 97) + draw % 26)
        return old

    if kind == "email":
        local = "".join(map(letter, identity.split("@")[0][:60]))
        return f"{local}@mail{next(draws) % 1000}.example.{('com', 'org', 'net')[next(draws) % 3]}"
    if kind == "ip":
        return ".".join(str(1 + next(draws) % 254) for _ in range(4))
    if kind in GIVEN_NAMES:
        names = GIVEN_NAMES[kind]
        first = hmac.new(secret, f"{kind}:{identity}".encode(), hashlib.sha256).digest()[0]
        more = [names[next(draws) % len(names)] for _ in range((attempt + 1) // 2)]  # names taken: double names follow
        return "-".join([names[first % len(names)], *more])
    if kind in SYLLABLES:
        parts = [SYLLABLES[kind][next(draws) % 16] for _ in range(3 + attempt // 4)]
        return "".join(parts).capitalize() + ENDINGS[kind]
    keep = {"phone": max(0, len(identity) - 10), "iban": 2}.get(kind, 0)  # country codes stay
    new = identity[:keep] + "".join(map(letter, identity[keep:]))
    if kind == "card" and _checks_out(identity):
        new = next(new[:-1] + d for d in "0123456789" if _checks_out(new[:-1] + d))
    return new


def written_as(old: str, kind: str, new: str) -> str:
    """A surrogate identity in the format in which the entity stood."""
    if kind == "email":
        return new.upper() if old.isupper() else new
    if kind in ("ip", *GIVEN_NAMES, *SYLLABLES):
        return new
    letters = iter(new)
    return "".join(next(letters) if re.match("[0-9A-Z]", c) else c for c in old)


ENTITY = "kind string, identity string"


def find_entities(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id``, ``kind`` and ``identity`` of the entities of every document, each once per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in bounded_slices(whole, "text"):
                rows = [(i, *e) for i, x in enumerate(column_texts(batch["text"])) for e in {(k, n) for *_, k, n in entities(x)}]
                at, kinds, names = ([r[c] for r in rows] for c in range(3))
                yield pa.record_batch([batch["id"].take(pa.array(at, pa.int64())), pa.array(kinds, pa.string()),
                                       pa.array(names, pa.string())], ["id", "kind", "identity"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {docs.schema[key].dataType.simpleString()}, {ENTITY}")


def redrawn(found: DataFrame, secret: bytes) -> DataFrame:
    """The entities whose first surrogate would clash, with the ``attempt`` that does not."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [surrogate(secret, *row) for row in zip(*[c.to_pylist() for c in batch.columns], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(new, pa.string())], [*batch.schema.names, "new"])

    known = settle(found.select("kind", "identity").distinct(), "entities")
    attempts = known.withColumn("attempt", F.lit(0))
    number = 0
    while True:
        drawn = settle(attempts.mapInArrow(draw, f"{ENTITY}, attempt int, new string"), f"surrogates-{number}")
        first = drawn.groupBy("kind", "new").agg(F.min(F.struct("attempt", "identity")).alias("first"), F.count(F.lit(1)).alias("n"))
        shared = first.filter("n > 1").select("kind", "new", F.col("first.identity").alias("stays"))
        taken = known.select("kind", F.col("identity").alias("new"), F.lit(True).alias("real"))
        judged = drawn.join(shared, ["kind", "new"], "left").join(taken, ["kind", "new"], "left")
        clash = F.coalesce("real", F.lit(False)) | F.coalesce(F.col("stays") != F.col("identity"), F.lit(False))
        judged = settle(judged.select("kind", "identity", "attempt", clash.alias("clash")), f"clashes-{number}")
        if judged.filter("clash").isEmpty():
            return judged.filter("attempt > 0").select("kind", "identity", "attempt")
        attempts = judged.select("kind", "identity", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))
        number += 1


def pseudonymise(docs: DataFrame, secret: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text`` and their number as ``n_replaced`` (a column so named is replaced).

    A null text stays null, a text without personal data stays as it is.  Repeated
    rows get the same surrogates, and an empty table stays empty.
    ``secret`` should be kept apart from the result: who has it can test guesses.
    """
    docs = docs.drop("n_replaced")
    found = settle(find_entities(docs, key, text), "document-entities")
    again = settle(redrawn(found, secret), "redrawn")
    # Few entities clash, so few documents need to be told of an attempt.
    told = found.join(again, ["kind", "identity"]).groupBy("id").agg(
        F.collect_set(F.struct("kind", "identity", "attempt")).alias("__attempts")
    )
    told = settle(told.withColumnRenamed("id", "__id"), "attempts")
    names = docs.columns
    schema = T.StructType([*docs.schema.fields]).add("n_replaced", T.IntegerType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in bounded_slices(whole, text):
                texts, counts = [], []
                for value, special in zip(batch[text].to_pylist(), batch["__attempts"].to_pylist(), strict=True):
                    attempts = {(x["kind"], x["identity"]): x["attempt"] for x in special or []}
                    parts, at, own = [], 0, entities(value or "")
                    for start, end, kind, identity in own:
                        new = surrogate(secret, kind, identity, attempts.get((kind, identity), 0))
                        parts += [value[at:start], written_as(value[start:end], kind, new)]
                        at = end
                    texts.append("".join([*parts, value[at:]]) if own else value)
                    counts.append(len(own))
                columns = [pa.array(texts, pa.string()) if name == text else batch[name] for name in names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int32())], [*names, "n_replaced"])

    joined = docs.join(told, F.col(key).eqNullSafe(F.col("__id")), "left").drop("__id")
    return joined.mapInArrow(run, schema)


def document_pseudonyms(spark: SparkSession, data_dir: str, secret: bytes | None = None) -> DataFrame:
    """Every document's text with personal data replaced, and the number of replacements.

    Without a ``secret`` a new one is drawn, which nobody gets to know: surrogates
    then agree within this result, not with those of another run.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, secret or secrets.token_bytes(32))
