"""Values as texts write them. All numbers here are made up for the tests."""

import pytest

from cabflow.llm import pseudonyms

CARD = "4111111111111111"


@pytest.mark.parametrize("text", [f"{CARD} 5500005555555559", f"{CARD} 12/27", f"17 {CARD}", "4111 1111 1111 1111 12/27", f"{CARD}-5500005555555559", f"212-555-0123 {CARD} 7"])
def test_card_numbers_next_to_other_digits_are_replaced(text):
    new, count = pseudonyms.replace_values(text, b"k")
    card = pseudonyms.card(CARD, b"k")
    plain = new.replace(" ", "")
    assert card in plain and CARD not in plain and "5500005555555559" not in new and "555-0123" not in new
    assert count == 1 + ("5500" in text or "555-" in text) and len(new) == len(text)


def test_short_dates_and_spaced_phone_numbers_are_replaced():
    for text in ("5.3.1980", "3/5/1980", "1980-3-5", "25.3.1980", "212 555 0123"):
        new, count = pseudonyms.replace_values(f"on {text}.", b"k")
        assert count == 1 and text not in new and len(new) == len(text) + 4
    short, full = pseudonyms.day("5.3.1980", b"k"), pseudonyms.day("1980-03-05", b"k")
    assert [int(x) for x in short.split(".")] == [int(x) for x in full.split("-")][::-1]
    assert pseudonyms.day(short, b"k", back=True) == "5.3.1980"


def test_card_numbers_after_signs_and_with_other_spaces_are_replaced():
    for text in (f"card-{CARD}", "no.-4111 1111 1111 1111", "4111.1111.1111.1111", "4111\u00a01111\u00a01111\u00a01111"):
        new, count = pseudonyms.replace_values(text, b"k")
        assert count == 1 and len(new) == len(text) and "1111" not in new
    # A price and a number beside it are not joined.
    assert pseudonyms.replace_values("1.25 411111111111", b"k") == ("1.25 411111111111", 0)


def test_numbers_with_an_area_code_in_front_are_replaced():
    new, count = pseudonyms.replace_values("call 020 7946 0958 now", b"k")
    assert count == 1 and "7946" not in new and len(new) == 22
