"""Names of people and postal addresses in texts.  All people, places and
contact data here are made up for the test."""

import random
import time

import rows

from kasa.llm import people, personal_data

KNOWN = "Jane Emily Thomas Maria Peter Laura Ahmet Sophie".split()
UNKNOWN = "Quillon Tavira Brenneke Osmunda".split()
SURNAMES = "Harrowgate Lindqvist Demirkan Oakhurst Pellerin Varga-Stein O'Maley".split()
STREETS = ["{n} Willowmere Road, Eastbrook {p}", "Lindenhofstraße {n}, {p} Neustadt", "{n} rue de la Fontaine, {p} Valmont",
           "{n} Kestrel Avenue"]
OTHER = ["The Open Archive Foundation met today", "We saw Green Harbour and left", "under the Public Library Licence",
         "see Chapter 12 of it", "They sold 40 Blue Kites there", "It was New Year then", "In Version 3 it is gone"]


def made_texts(rng, many):
    """Texts with the names and addresses that stand in them."""
    for _ in range(many):
        first = rng.choice(KNOWN if rng.random() < 0.8 else UNKNOWN)
        name = f"{first} {rng.choice(SURNAMES)}"
        place = rng.choice(STREETS).format(n=rng.randint(1, 250), p=rng.randint(10000, 99999))
        wording = rng.randrange(5)
        if wording == 0:
            yield f"{rows.prose(rng, 9)} my name is {name} and I live at {place}. {rows.prose(rng, 5)}", {name, place}
        elif wording == 1:
            yield f"{rows.prose(rng, 5)} contact {name}, me@x.example, address: {place}", {name, place}
        elif wording == 2:
            yield f"{rows.prose(rng, 5)} then Dr. {name} said {rows.prose(rng, 5)}", {name}
        else:
            yield f"{rows.prose(rng, 5)} {rng.choice(OTHER)} {rows.prose(rng, 5)}", set()


def test_names_and_addresses_are_found_by_votes(spark):
    made = list(made_texts(random.Random(5), 1500))
    table = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(made)], "doc_id long, text string")
    right = found = wanted = 0
    for r in personal_data.find_personal_data(table).collect():
        text, true = made[r["doc_id"]]
        got = {text[s["start"]:s["end"]] for s in r["added"]}
        right, found, wanted = right + len(got & true), found + len(got), wanted + len(true)
    assert right / found > 0.95 and right / wanted > 0.9, (right, found, wanted)


def test_texts_without_people_get_no_span(spark):
    rng = random.Random(6)
    texts = [(k, f"{rows.prose(rng, 9)} {rng.choice(OTHER)} {rows.prose(rng, 9)}") for k in range(400)]
    found = personal_data.find_personal_data(spark.createDataFrame(texts + [(400, None), (401, "")], "doc_id long, text string"))
    assert found.where("size(added) > 0").count() == 0


def test_extent_of_names_and_addresses():
    def names(text):
        return [text[a:b] for a, b, _ in people.names(text, [])]
    assert names("Yesterday Jane Doe met Mr Karl von der Heide and Dr. Smith") == ["Jane Doe", "Karl von der Heide", "Smith"]
    assert names("One Two Three Four Five Six") == names("Hello there") == names("") == []
    text = "é at 12 Maple Street, Springfield, IL 62704 or Hauptstraße 5."
    assert [text[a:b] for a, b, _ in people.addresses(text)] == ["12 Maple Street, Springfield, IL 62704", "Hauptstraße 5"]


def test_added_spans_stay_clear_of_fixed_patterns():
    text = "call Jane Doe +1 (222) 555-0100 Maple Road"
    base = personal_data.base_spans(text)
    added = personal_data.people_candidates(text, base)
    assert [text[a:b] for a, _, b, _ in added] == ["Jane Doe", "Maple Road"]


def test_long_odd_texts_take_linear_time():
    start = time.process_time()
    for part in ("A", "Aa ", "Aa-", "1 Aa ", "12345 ", "A'", "rue de ", "Aa de de ", "A. ", "Mr. "):
        personal_data.people_candidates(part * 60_000, [])
    assert time.process_time() - start < 30
