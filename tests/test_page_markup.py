"""Names on pages with unusual markup, read as a browser reads them. All markup is made up for the tests."""

import pytest

from lapse.functions import pages


def names(cell):
    html = f'<div id="{pages.TABLE_WRAPPER_ID}"><table><tr><td>{cell}</td></tr></table></div>'
    return pages.read_page(html)["names"]


LINK = '<a class="exp-domain-link">'


@pytest.mark.parametrize(
    "cell, want",
    [
        (f"{LINK}x.com</a>", ["x.com"]),
        ('<a class="exp-domain-link"/>x.com</a>', ["x.com"]),
        (f"<textarea>{LINK}x.com</a></textarea>{LINK}y.com</a>", ["y.com"]),
        ('<a class="exp-domain-link" class="other">x.com</a>', ["x.com"]),
        ('<a class="other" class="exp-domain-link">x.com</a>', []),
        (f"{LINK}x</br>y</a>", ["x<br>y"]),
        (f"{LINK}x</p>y</a>", ["x<p></p>y"]),
        (f"<b>{LINK}x</b>y</a>z", ["x", "y"]),
        (f"{LINK}x<svg><path/><path/></svg></a>", ["x<svg><path></path><path></path></svg>"]),
        (f"<b>{LINK}x.com</td><td>{LINK}y.com</a>", ["x.com", "y.com"]),
    ],
)
def test_names(cell, want):
    assert names(cell) == want


def test_deep_nesting():
    assert names(f"{LINK}{'<span>' * 5000}x</a>") == ["<span>" * 5000 + "x" + "</span>" * 5000]


def test_page_labels_of_any_length():
    assert [pages.page_number(t) for t in ("0" * 5000 + "12", "9" * 5000, "+3", "65536", "65535", "0", "")] == [12, None, 3, None, 65535, 0, None]
