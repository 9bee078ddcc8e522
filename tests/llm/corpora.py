"""Small test corpora. All text and credentials are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": "int64", "text": "string"})
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})

SYLLABLES = {
    "north": "th er on an re he in ed nd ha at en es st ing".split(),
    "south": "ción ñ ra os as que ga ll rr ado mi ez bo ó ja".split(),
    "east": "sch ung ü ä ö keit ver ge pf tz ß ein lich be zu".split(),
}


def generate_text(seed, n_words, lang="north"):
    """Generate seeded random text with about twelve words per line and one to three syllables per word."""
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [10, 1, 1])[0] for word in words
    ).strip()


def line(seed, n_words, lang="north"):
    return " ".join(generate_text(seed, n_words, lang).split())


def replace_random_words(text, seed, n_edits=1):
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_documents(texts):
    """Build document rows from (id, text) pairs or plain texts, which use their index as the id."""
    pairs = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    langs = ["north", "north", None, "south"]
    sources = ["web", "web", "books", None, "web"]
    return [
        (doc_id, text, langs[n % 4], sources[n % 5], len(text or ""))
        for n, (doc_id, text) in enumerate(pairs)
    ]


def table(rows, schema=DOCUMENTS_SCHEMA):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_dataframe(spark, rows, schema=DOCUMENTS_SCHEMA):
    return spark.createDataFrame(table(rows, schema))


def write_corpus(output_dir, docs=(), benchmark=(), labels=(), extra_columns=()):
    docs = table(docs)
    for name in extra_columns:
        docs = docs.append_column(name, pa.repeat(f"my {name}", len(docs)))
    tables = {
        "documents": docs,
        "benchmark": table(benchmark, BENCHMARK_SCHEMA),
        "labels": table(labels, LABELS_SCHEMA),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def read_rows(data_dir, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def odd_corpus():
    """Build documents, benchmark items and labels with nulls, duplicates, ties, boundary lengths and known positives."""
    footer = line("footer", 14)
    passage = line("passage", 70, "south")
    question = line("question", 30)
    article = generate_text("article", 900)
    texts = [
        *(
            None,
            None,
            "",
            "",
            " \t\r\n\x0b\x0c",
            "\n\n",
            "one",
            "One two THREE",
            "one two three",
            "123 456 !!!",
        ),
        *(
            "É" * 40,
            "é" * 40,
            "É" * 40,
            "É" * 40,
            "É" * 40,
            "É" * 40,
            *["x" * 39] * 5,
            "\x00   \x85 \x1c 😀 İ K",
        ),
        *(f"{generate_text(n, 60)}\n{footer}" for n in range(4)),
        *(
            f" \t{footer.upper()}\r\n{generate_text(n, 40, 'east')}\n{footer}\n"
            for n in range(4, 7)
        ),
        *(
            f"{generate_text(n, 50, 'south')} {passage} {generate_text(-n, 20, 'south')}"
            for n in range(7, 12)
        ),
        *(
            article,
            article,
            *(replace_random_words(article, n) for n in range(6)),
            f"{passage} and {passage}",
        ),
        *(
            question,
            question.upper().replace(" ", "-"),
            f"{generate_text(12, 2000)} {question}",
        ),
        " ".join(question.split()[:12]),
        *(
            "Short Item! " + line(13, 38),
            "short item " + line(14, 39),
            "short",
            "item",
            "lonely lonely",
        ),
        *(
            "buy now " * 150,
            "a" * 200,
            "b" * 201,
            "c" * 199,
            "c" * 199,
            "a line\n\n \n \na line\n#*$%&|<> a line",
        ),
        "###".join(generate_text(15, 200).split(" ")).replace("###", "### "),
        f"é😀 PassWord = 'hunter22' token: token: abcdefg api_key={'0f' * 13} AKIA{'Q7' * 8} AKIAQ7 secret=12345",
        "apikey:AKIA" + "Z" * 17 + " " + "a" * 23 + " paſſword=abcdefgh toKen=abcdefgh",
        generate_text("very long", 60_000),
        *(generate_text(n, 150, lang) for n in range(20, 30) for lang in SYLLABLES),
    ]
    docs = make_documents(
        [
            *texts,
            (None, footer),
            (None, generate_text(16, 80)),
            (500, generate_text(17, 80)),
            (500, f"{footer}\nmore"),
        ]
    )
    benchmark_items = [
        (9, question),
        (10, question),
        (10, question),
        (2, "short, ITEM"),
        (None, "lonely"),
        (3, None),
        (4, "?!"),
    ]
    labels = [(n, 1, 0) for n in range(len(texts) - 31, len(texts))] + [
        (0, 1, None),
        (None, 1, 0),
        (1, None, None),
    ]
    return {
        "docs": [*docs, docs[23], docs[-5]],
        "benchmark": benchmark_items,
        "labels": labels + labels[:2],
    }
