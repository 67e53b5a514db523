"""The HTML page reader on hand-written pages (made up for the test)."""

from pricewatch.functions.html import FieldRule, extract_fields
from pricewatch.operators.collection import SHOP_A_RULES, SHOP_B_BOLD_SELLER, SHOP_B_RULES

A = list(SHOP_A_RULES)
B = [SHOP_B_RULES[0], SHOP_B_RULES[2], SHOP_B_BOLD_SELLER]


def test_shop_a_fields():
    assert extract_fields('<span id="productTitle"> Red <b>Mug</b> </span>', A) == ["RedMug", "N/A", "Sold Out"]
    assert extract_fields('<span id="productTitle"></span>', A)[0] == ""
    assert extract_fields('<a id="sellerProfileTriggerId">A &amp; B</a>', A)[1] == "A & B"
    page = '<span class="x aok-offscreen">€5.00</span><span class="aok-offscreen">€9.00</span>'
    assert extract_fields(page, A)[2] == "€5.00"
    assert extract_fields("<p>nothing here</p>", A) == ["N/A", "N/A", "Sold Out"]
    assert extract_fields(None, A) == ["N/A", "N/A", "Sold Out"]


def test_decoys_in_script_style_and_comments_are_ignored():
    page = (
        "<script>var t='<span id=\"productTitle\">Decoy</span>';</script>"
        "<style>.aok-offscreen{}</style><!-- <span class=\"aok-offscreen\">€0,01</span> -->"
        '<SPAN ID="productTitle">\n  Real <i>one</i> </SPAN><span class="aok-offscreen">46,74 €</span>'
    )
    assert extract_fields(page, A) == ["Realone", "N/A", "46,74 €"]


def test_nested_same_tag_and_unclosed_elements():
    page = '<span id="productTitle">a<span>b</span>c</span><span class="aok-offscreen">x<br>y'
    assert extract_fields(page, A) == ["abc", "N/A", "xy"]


def test_shop_b_fields():
    page = (
        '<h1 class="x-item-title__mainTitle"> Red <b>Mug</b> </h1>'
        '<div class="x-price-primary"><p><span>EUR 12,99</span></p></div>'
        '<span class="ux-textspans ux-textspans--BOLD">shop1</span>'
    )
    assert extract_fields(page, B) == ["Red Mug", "EUR 12,99", "shop1"]
    assert extract_fields("<div></div>", B) == ["N/A", "Sold Out", "Market B"]


def test_price_span_must_lie_inside_the_price_div():
    page = (
        '<span>outside</span><div class="x-price-primary"></div><span>after</span>'
        '<div class="wrap"><div class="x-price-primary"><div>skip</div><span> EUR 1,00 </span></div></div>'
    )
    assert extract_fields(page, B)[1] == "EUR 1,00"


def test_bold_seller_needs_both_class_tokens_first_wins():
    page = (
        '<span class="ux-textspans--BOLD">only one</span>'
        '<span class="notice ux-textspans--BOLD ux-textspans"> Notice </span>'
        '<span class="ux-textspans ux-textspans--BOLD">seller</span>'
    )
    assert extract_fields(page, B)[2] == "Notice"


def test_void_and_self_closing_tags_do_not_nest():
    rule = [FieldRule("span", elem_id="t", join="whole")]
    assert extract_fields('<span id="t">a<img src=x>b<span/>c</span>d', rule) == ["abc"]


def test_a_text_run_is_one_piece_even_when_split_by_the_parser():
    rule = [FieldRule("span", elem_id="t")]
    assert extract_fields('<span id="t"> a < b </span>', rule) == ["a < b"]
    assert extract_fields('<span id="t"> a <!-- c --> b <i> c </i></span>', rule) == ["abc"]


def test_an_end_tag_closes_what_was_opened_inside_its_element():
    rule = [FieldRule("span", elem_id="t")]
    assert extract_fields('<div><span id="t">Title</div><p>other</p>', rule) == ["Title"]
    assert extract_fields('<span id="t">a</b><i>b</span>c', rule) == ["ab"]
