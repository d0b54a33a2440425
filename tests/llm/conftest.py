import random

import pytest

VOCABULARY = [a + b for a in "ka lo mi ne pu ra si to".split() for b in "da fe gi ho ju el on is ar".split()]


@pytest.fixture(scope="session")
def rows():
    """Made-up documents: prose, exact and near copies, shared passages, personal data, and odd texts."""
    draw = random.Random(5)

    def prose(count):
        return " ".join(draw.choice(VOCABULARY) + draw.choice(["", "", "", ".", ",", "é"]) for _ in range(count))

    texts = [prose(draw.randint(30, 300)) for _ in range(60)]
    passage = prose(60)
    for k in range(0, 40, 4):
        texts.append(prose(20) + " " + passage + "\n" + prose(15))
        words = texts[k].split()
        words[draw.randrange(len(words))] = "changed"
        texts += [texts[k], " ".join(words), texts[k].upper()]
    texts += [None, "", " \n\t ", "one", "one two", "One two", "x" * 5000, "ab " * 900, "\n".join([passage] * 3),
              "write to a.b@mail.example.com or +1 (555) 010-2030, 10.0.0.255 not 10.0.0.256; 4111 1111 1111 1111 é@é"]
    return list(enumerate(texts, start=1))


@pytest.fixture(scope="session")
def documents(spark, rows):
    """The documents with columns whose names the operations use for themselves."""
    wide = [(doc, text, "x", 1.5, None, doc) for doc, text in rows]
    return spark.createDataFrame(wide, "doc_id long, text string, hash string, count double, link string, family long").repartition(3)


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.limit(0)
