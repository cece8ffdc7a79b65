"""Synthetic training data for the PII tagger, for users who have no labelled texts of their own.

Sentences are generated from templates, and every value in them is random. Since the tagger sees only
word shapes and cue words, the filler words around a template need not be meaningful.
"""

import random
import re
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lendloom.llm.spans import SPANS_ARROW_TYPE
from lendloom.llm.word_shapes import CUE_WORDS_BY_CATEGORY

# Template syntax: # is a digit, % a hex digit, ^ an uppercase letter, ~ a lowercase word and N a small number.
# <cue> is a cue word from that category, <Cue> is the same capitalised, and « » delimit the PII span.
PII_TEMPLATES = {
    "name": [
        "<Title>. «^~»",
        "<Title> «^~»",
        "<Title>. «^~ ^~»",
        "<Title> «^~ ^~»",
        "<Title>. «^~ ^. ^~»",
        "<naming> ~ «^~ ^~»",
        "<Naming>: «^~ ^~»",
        "<Naming> «^~ ^~»",
        "<naming> «^~ ^~»",
        "<naming>, «^~ ^~-^~»",
        "^~ <naming> ~ «^~ ^~»",
        "<naming> ~ «^~ ^~», ^",
        "<naming> ~ «^~ ^~ ^~»",
        "<Title>. «^~ ^~», ^~",
        "«<Given> ^~»",
        "«<Given> ^~» ~",
        "~ «<Given> ^~»",
        "«<Given> ^. ^~»",
        "«<Given> ^~-^~»",
        "«<Given> <Given> ^~»",
        "<Title>. «<Given> ^~»",
        "<naming> ~ «<Given> ^~»",
        "<Header> «^~ ^~»",
        "<Header> «<Given> ^~»",
    ],
    "address": [
        "«N ^~ <Street>»",
        "«N ^~ ^~ <Street>»",
        "«#### ^~ <Street>»",
        "«N^ ^~ <Street>»",
        "«N ^~ <Street>, ^~, ^^ #####»",
    ],
    "birth": [
        "<birth> ~ «N <Month> ####»",
        "<birth> «<Month> N, ####»",
        "<birth> ~ «##/##/####»",
        "<birth> «##.##.####»",
        "<birth>: «####-##-##»",
        "<Birth>: «##/##/####»",
        "<birth> ~ «####-##-##»",
    ],
    "contact": [
        "«~@~.~»",
        "«~.~@~.~»",
        "«~.##@~#.~.~»",
        "«~_~N@~-~.~.~»",
        "«^~.^~@~.~»",
        "«~ <spelled_at> ~ <spelled_dot> ~»",
        "«~.~ <spelled_at> ~.~»",
        "«~<spelled_at>~.~»",
        "«(###) ###-####»",
        "«###-###-####»",
        "«###.###.####»",
        "«+# (###) ###-####»",
        "«+## ## #### ####»",
        "«+###########»",
        "<phone> «###-####»",
        "<Phone>: «#### ### ####»",
        "<phone> «##########»",
        "<phone> ~ «##### ######»",
        "<Phone>. «## ## ## ## ##»",
        "<Phone> «### #### ####»",
        "<phone> ~ ~ «### ### ####»",
    ],
    "account": [
        "«###-##-####»",
        "«#### #### #### ####»",
        "«####-####-####-####»",
        "«################»",
        "«^^## #### #### #### #### ##»",
        "«^^##^^^^##############»",
        "«^^####################»",
        "<account> ~ «^########»",
        "<Account>: «#########»",
        "<account> ~ «##########»",
    ],
    "host": [
        "«N.N.N.N»",
        "«N.N.N.N:####»",
        "«%%:%%:%%:%%:%%:%%»",
        "«%%%%:%%%:%%%%::%%%%:%%%:%%%%»",
    ],
}

# Hard negatives that resemble PII: titles, amounts, dates, versions, hashes and cue words with no PII after them.
NON_PII_TEMPLATES = [
    "^~ ^~",
    "^~ ^~ ^~",
    "^^^ ^~ ^~ ^~",
    "^~ ^~, ^~ #.#",
    "^^ ^^-^^ #.#",
    "^~: ^~ ^~",
    "^~ (~) #### ^~ ^~",
    "^~ | ^~",
    "N",
    "N ^~",
    "N ^~ ^~",
    "####",
    "#####",
    "########",
    "##########",
    "N,###",
    "$N.##",
    "N N N",
    "####-####",
    "(N)",
    "#### ####",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "N <Month> ####",
    "<Month> N, ####",
    "##:##",
    "##:##:##",
    "#.#.N",
    "v#.N",
    "^^-####",
    "~.~",
    "~://~.~.~/~",
    "@~",
    "%%%%%%%%%%%%%%%%%%%%",
    "~=%%%%%%%%%%%%%%%%",
    "^^^^#^^##^^^#^^",
    '~ = "%%%%%%%%%%%%%%%%%%%%%%%%"',
    "<title> ~",
    "<naming> ~ ~",
    "<Naming> ~",
    "<street>",
    "<Street>",
    "^~. <Street>",
    "^~ <street>",
    "<birth> ~",
    "<month>",
    "<phone> ~",
    "<account> ~",
    "<spelled_dot>",
    "^~. ^. ^~",
    "^~. ^~. ^~",
    "^ ^ ^ ^ ^ ^",
    "^, ^, ^, ^,",
    "^~ ^~ ^~ ^~ ^~ ^~",
    "^~, ^~, ^~, ^~,",
    "^^^ ^^ ^^^^, ^^ ^^^.",
    "^^^!! ^^,!! ^^^^.!! ^^!!",
    "^^! ^^! <Street>! ^^!",
    "<Street> <Street>, <Street>",
    "~? ^~; ~: ^~",
    "<thing> <naming> ~ ^~ ^~",
    "<Thing> <naming>: ^~ ^~",
    "<thing> <naming> ^~ ^~",
    "<Given> ^~ <Institution>",
    "<Header> ~",
    "^~ <Institution>",
]

_FILLER_WEIGHTS = {
    "~": 24,
    "~,": 4,
    "~. ^~": 6,
    "~. ^~.": 2,
    "~. ^.": 1,
    "~. ^": 1,
    "^~": 2,
    "^": 1,
    "^^": 1,
    "~!": 1,
    "|": 1,
}
# A value recognisable by its format alone may still follow a cue word, which must not shift the start of its span.
_PLACEHOLDER_BY_CUE = {"contact": "<phone>", "account": "<account>"}
_WILDCARD_ALPHABETS = {"#": digits, "%": digits + "abcdef", "^": ascii_uppercase}
_SCHEMA = pa.schema({"text": pa.string(), "spans": SPANS_ARROW_TYPE})


def generate_synthetic_examples(
    spark: SparkSession, examples_per_template: int = 24, seed: int = 0
) -> DataFrame:
    """Generate ``examples_per_template`` labelled sentences per template, with columns ``text`` and ``spans``."""
    rng = random.Random(seed)
    templates = [
        (kind, template)
        for kind, kind_templates in PII_TEMPLATES.items()
        for template in kind_templates
    ]
    templates += [(None, template) for template in NON_PII_TEMPLATES]
    rows = []
    for kind, template in templates * examples_per_template:
        if (
            kind in _PLACEHOLDER_BY_CUE
            and template.startswith("«")
            and rng.random() < 0.3
        ):
            template = " ".join(
                [_PLACEHOLDER_BY_CUE[kind], *"~" * rng.randrange(3), template]
            )
        sentence_parts = [
            *_sample_fillers(rng),
            template + rng.choice(["", "", ".", ","]),
            *_sample_fillers(rng),
        ]
        annotated = _render_template(" ".join(sentence_parts), rng)
        spans = [(annotated.index("«"), annotated.index("»") - 1, kind)] if kind else []
        rows.append({"text": re.sub("[«»]", "", annotated), "spans": spans})
    return spark.createDataFrame(pa.Table.from_pylist(rows, _SCHEMA))


def _sample_fillers(rng: random.Random) -> list[str]:
    return rng.choices(
        list(_FILLER_WEIGHTS), list(_FILLER_WEIGHTS.values()), k=rng.randrange(4)
    )


def _render_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if category := match[1]:
            word = rng.choice(CUE_WORDS_BY_CATEGORY[category.lower()].split())
            return word.capitalize() if category[0].isupper() else word
        if match[0] == "~":
            return "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 8)))
        if match[0] == "N":
            return str(rng.randint(1, rng.choice([9, 99, 255])))
        return rng.choice(_WILDCARD_ALPHABETS[match[0]])

    return re.sub(r"<(\w+)>|[#%^~N]", fill_placeholder, template)
