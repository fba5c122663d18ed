"""Main text of pages in layouts that the training pages do not have."""

import time

import pytest

from shelfcast.llm import labelled_pages, main_text

# Made-up sentences in no language.
TEXT = "Ren tala vost imer, dano kel sura pell; tomi rask en velu dara. Osk finu mar tel, sipa runo velt en gara."
MENU = "<nav><ul><li><a>Home</a><li><a>News</a></ul></nav>"
PAGES = {
    "one paragraph": (f"<body>{MENU}<article><p>{TEXT}</p></article><footer>Imprint &copy; runo</footer></body>", TEXT),
    "no article element": (f'<body>{MENU}<div class="story"><h1>Velta runo</h1><p>{TEXT}</p></div><footer>Imprint</footer></body>', f"Velta runo\n{TEXT}"),
    "article body": (f'<body><header>Site name</header><div class="article-body"><p>{TEXT}</p></div></body>', TEXT),
    "names on a wrapper": (f'<body><div class="site header-fixed"><header>Site</header><article><p>{TEXT}</p></article></div></body>', TEXT),
    "names on the body": (f'<body class="single comments-open"><article><h1>Velta runo</h1><p>{TEXT}</p></article></body>', f"Velta runo\n{TEXT}"),
    "comment list": (f'<body><article><p>{TEXT}</p></article><ol class="commentlist"><li><p>{TEXT}</p><li>{TEXT}</ol></body>', TEXT),
    "advert inside": (f'<body><article><p>{TEXT}</p><div class="ad"><p>Velta runo!</p></div><p>{TEXT}</p></article></body>', f"{TEXT}\n{TEXT}"),
}


@pytest.fixture(scope="module")
def model():
    return main_text.train_text_model()


@pytest.mark.parametrize("layout", PAGES)
def test_layouts(model, layout):
    page, text = PAGES[layout]
    assert model.extract(page) == text


def _share_right(model, pages):
    right = 0
    for page in pages:
        blocks = main_text.leaf_blocks(page)
        right += model.labels(blocks) == [block.main for block in blocks]
    return right / len(pages)


def test_articles_in_elements_held_out_from_training(monkeypatch):
    held_out = ['<div class="story">', '<section class="article">', '<div class="news-item">', '<div id="article">']
    everything = labelled_pages.ARTICLES
    monkeypatch.setattr(labelled_pages, "ARTICLES", [a for a in everything if a not in held_out])
    model = main_text.train_text_model(labelled_pages.labelled_pages())
    monkeypatch.setattr(labelled_pages, "ARTICLES", held_out)
    assert _share_right(model, labelled_pages.labelled_pages(200, seed=5)) > 0.9


def test_time_does_not_grow_with_the_square_of_depth(model):
    def seconds(depth):
        start = time.perf_counter()
        model.extract('<div class="a b">' * depth + f"<p>{TEXT}</p>" * 10 + "</i></div>" * depth)
        return time.perf_counter() - start

    seconds(1_000)
    assert seconds(32_000) < 40 * max(seconds(2_000), 0.01)


def test_empty_and_very_long_pages(model):
    assert model.extract(None) == model.extract("") == model.extract("<p> \n") == ""
    long_text = f"{TEXT} " * 20_000
    assert model.extract(f"<article><h1>Velta runo</h1><p>{long_text}</p></article>") == f"Velta runo\n{long_text.strip()}"


def test_table_of_pages(spark, tmp_path):
    """Repeated rows stay, and an empty table gives none."""
    rows = [(1, "u", PAGES["one paragraph"][0]), (1, "u", PAGES["one paragraph"][0]), (2, None, None), (3, "v", "")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    frame.write.parquet(f"{tmp_path}/a/pages.parquet")
    frame.limit(0).write.parquet(f"{tmp_path}/b/pages.parquet")
    found = sorted((r.page_id, r.text, r.n_chars) for r in main_text.page_texts(spark, f"{tmp_path}/a").collect())
    assert found == [(1, TEXT, len(TEXT)), (1, TEXT, len(TEXT)), (2, "", 0), (3, "", 0)]
    assert main_text.page_texts(spark, f"{tmp_path}/b").count() == 0
