"""Extract the main text of web pages using a graphical model over their element trees.

Each node is classified as content or boilerplate from its markup, link density and the page's text density.
Parent-child potentials encourage adjacent nodes to share a label, so a short paragraph is kept with its article and
a long comment is dropped with its thread. A text block is kept if its marginal probability of being content is high.
"""

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, arrow_udf, broadcast, col, lit, xxhash64

from tillworks.llm.corpus import deduplicate_by_id, limit_arrow_batch_size
from tillworks.llm.html_trees import PAGE, TEXT, parse_pages
from tillworks.llm.shards import assign_shard
from tillworks.llm.tree_model import Forest, TreeModel
from tillworks.llm.word_arrays import iter_slices_by_size
from tillworks.sources.tables import materialize

BLOCK_SEPARATOR = "\n\n"
WORKING_SET_BYTES = 2**21
PAGES_PER_TRAINING_TASK = 128
PRIOR_STRENGTH = 5.0

# Tags and class, id or role keywords that indicate boilerplate or article content.
BOILERPLATE_TAGS = ("aside", "dialog", "footer", "form", "header", "menu", "nav")
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright footer header login masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)
ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())

NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
CONTAINER_TAGS = (PAGE, "article", "body", "div", "main", "section", "td")
HEADLINE_BONUS = 5

# Prior weight of each feature: its contribution to the log-odds of content before training.
PRIOR_WEIGHTS = {
    "is_element": -1.0,
    "is_text": -1.0,
    "in_furniture": -10.0,
    "in_marked_article": 5.5,
    "beside_marked_article": -4.0,
    "in_named_article": 1.0,
    "in_densest_prose": 2.5,
    "in_headline": 3.0,
    "link_share": -5.0,
    "log_length": 0.1,
}
PRIOR_MODEL = TreeModel(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[0.0, -1.5], [-1.5, 0.0]])
)


def extract_main_text(
    pages: DataFrame, model: TreeModel, *, min_probability: float = 0.5
) -> DataFrame:
    """Add each page's main ``text``, and all its visible ``blocks`` with their ``probability`` of being content.

    ``pages`` must have ``page_id`` and ``html``. Character references are decoded, whitespace within a block is
    collapsed, and blocks are joined by a blank line in document order. Null, empty and content-free pages yield
    an empty string. Malformed HTML and arbitrarily deep nesting are supported.
    """

    @arrow_udf("array<struct<text:string,probability:double>>")
    def score_blocks(html: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _PageBatch(html[row_slice]).blocks(model)
                for row_slice in iter_slices_by_size(html, WORKING_SET_BYTES)
            ]
        )

    limit_arrow_batch_size(pages)
    scored_df = deduplicate_by_id(pages, "page_id").withColumn(
        "blocks", score_blocks("html")
    )
    content_blocks = F.filter(
        "blocks", lambda block: block["probability"] > min_probability
    )
    return scored_df.withColumn(
        "text", array_join(content_blocks["text"], BLOCK_SEPARATOR)
    )


def fit_content_model(
    pages: DataFrame,
    *,
    label: str | None = None,
    sample_pages: int = 1024,
    prior: TreeModel = PRIOR_MODEL
) -> TreeModel:
    """Train on at most ``sample_pages`` pages by fitting one model per shard and averaging the parameters.

    The ``label`` column holds a page's main text, in the format returned by ``extract_main_text``, or null. If it is
    omitted, labels are derived from ``<article>`` or ``<main>`` tags on pages that have them. Each page is used both
    as is and with its markup features masked, so the model generalizes to pages without semantic markup. Returns
    ``prior`` if no page has a label.
    """
    main_text = col(label) if label else lit(None).cast("string")
    labeled_df = deduplicate_by_id(
        pages.select("page_id", "html", main_text.alias("main_text")), "page_id"
    ).filter(
        col("main_text").isNotNull()
        if label
        else col("html").rlike(r"(?i)<(article|main)\b")
    )
    sample_ids_df = materialize(
        labeled_df.select("page_id").orderBy(xxhash64("page_id")).limit(sample_pages),
        "page-sample",
    )
    num_shards = max(1, math.ceil(sample_ids_df.count() / PAGES_PER_TRAINING_TASK))

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("page_id")
        model = _PageBatch(shard["html"]).trained(
            prior, shard["main_text"].to_pylist() if label else None
        )
        return pa.table(
            {"weights": [model.weights], "potentials": [model.potentials.tolist()]}
        )

    shards = (
        labeled_df.join(broadcast(sample_ids_df), "page_id")
        .withColumn("part", assign_shard("page_id", num_shards))
        .groupBy("part")
    )
    models = sorted(
        shards.applyInArrow(
            train_shard, "weights array<double>, potentials array<array<double>>"
        ).collect()
    )
    if not models:
        return prior
    return TreeModel(
        *(
            np.mean([model[name] for model in models], axis=0)
            for name in ("weights", "potentials")
        )
    )


class _PageBatch:
    """A batch of parsed pages, stored as a single forest with one array entry per node."""

    def __init__(self, html: pa.Array | pa.ChunkedArray):
        pages, parents, depths, tags, self.names, self.texts, link_chars = zip(
            *parse_pages(html.to_pylist())
        )
        self.pages = np.array(pages)
        self.tags = np.array(tags)
        self.roots, self.is_text = np.flatnonzero(self.tags == PAGE), self.tags == TEXT
        self.chars = np.fromiter(map(len, self.texts), float)
        self.link_chars = np.array(link_chars, float)
        # Detach elements with no text; otherwise many empty spacers could outweigh their parent's content.
        has_text = Forest(np.array(parents), np.array(depths)).summed_up(self.chars) > 0
        self.depths = np.where(has_text, depths, 0)
        self.forest = Forest(np.where(has_text, parents, -1), self.depths)

    def blocks(self, model: TreeModel) -> pa.Array:
        """Return each page's text blocks with their marginal probabilities of being content."""
        marginals = model.marginals(self.forest, self._features(*self._markup()))[0]
        leaves = np.flatnonzero(self.is_text)
        texts = pa.array([self.texts[leaf] for leaf in leaves], pa.string())
        blocks = pa.StructArray.from_arrays(
            [texts, marginals[leaves]], ["text", "probability"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(leaves, [*self.roots, len(self.tags)]), blocks
        )

    def trained(self, prior: TreeModel, main_texts: list[str] | None) -> TreeModel:
        """Fit a model with and without markup features. If ``main_texts`` is None, derive labels from the markup."""
        in_boilerplate, in_marked_article, in_named_article = self._markup()
        if main_texts is None:
            is_content = in_marked_article & ~in_boilerplate
        else:
            content_blocks = [set(text.split(BLOCK_SEPARATOR)) for text in main_texts]
            is_content = np.array(
                [
                    text in content_blocks[page]
                    for page, text in zip(self.pages, self.texts)
                ]
            )
        # Label elements that contain content as positive, up to the lowest common ancestor of all content blocks.
        content_counts = self.forest.summed_up(is_content & self.is_text)
        labels = content_counts > 0
        labels[
            self.forest.parents[
                (content_counts == self._of_page(content_counts))
                & (self.depths > 0)
                & ~self.is_text
            ]
        ] = False

        parents = self.forest.parents
        no_markup = np.zeros_like(in_marked_article)
        augmented_forest = Forest(
            np.append(parents, np.where(parents < 0, -1, parents + len(parents))),
            np.tile(self.depths, 2),
        )
        features = np.vstack(
            [
                self._features(in_boilerplate, in_marked_article, in_named_article),
                self._features(no_markup, no_markup, no_markup),
            ]
        )
        return prior.trained(
            augmented_forest, features, np.tile(labels, 2).astype(int), PRIOR_STRENGTH
        )

    def _markup(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return masks for nodes in boilerplate, in ``<article>`` or ``<main>``, and in article-keyword elements."""
        forest, tags = self.forest, self.tags
        is_boilerplate = np.isin(tags, BOILERPLATE_TAGS) | self._named_with(
            BOILERPLATE_KEYWORDS
        )

        # An element that wraps the article is not boilerplate, even if it is a form or has a class like "with-sidebar".
        prose_chars = forest.summed_up(self.chars - self.link_chars)
        has_main, has_article, has_headline = (
            forest.summed_up(tags == tag) > 0 for tag in ("main", "article", "h1")
        )
        has_most_prose = (2 * prose_chars > self._of_page(prose_chars)) & (
            tags != "header"
        )
        wraps_article = (
            (tags == "body")
            | has_main
            | (has_headline & (has_article | has_most_prose))
        )
        in_boilerplate = forest.passed_down(is_boilerplate & ~wraps_article)

        in_article, in_main = (
            forest.passed_down((tags == tag) & ~in_boilerplate)
            for tag in ("article", "main")
        )
        in_marked_article = np.where(
            self._anywhere_on_page(in_article), in_article, in_main
        )
        # Treat the headline as part of the article, even when it is inside the article's own header.
        in_boilerplate &= ~(in_marked_article & forest.passed_down(tags == "h1"))
        return (
            in_boilerplate,
            in_marked_article,
            forest.passed_down(
                self._named_with(ARTICLE_KEYWORDS) & ~in_boilerplate & (tags != "body")
            ),
        )

    def _named_with(self, keywords: frozenset[str]) -> np.ndarray:
        matching_names = {
            names
            for names in set(self.names)
            if keywords.intersection(map(str.lower, NAME_TOKEN_PATTERN.findall(names)))
        }
        return np.array([names in matching_names for names in self.names])

    def _features(
        self,
        in_boilerplate: np.ndarray,
        in_marked_article: np.ndarray,
        in_named_article: np.ndarray,
    ) -> np.ndarray:
        subtree_chars = self.forest.summed_up(self.chars)
        # Exclude nested boilerplate from link density so its links do not penalize the enclosing element.
        content_chars, content_link_chars = (
            self.forest.summed_up(values * ~in_boilerplate)
            for values in (self.chars, self.link_chars)
        )
        features = {
            "is_element": ~self.is_text,
            "is_text": self.is_text,
            "in_furniture": in_boilerplate,
            "in_marked_article": in_marked_article,
            "beside_marked_article": self._anywhere_on_page(in_marked_article)
            & ~in_marked_article,
            "in_named_article": in_named_article,
            "in_densest_prose": self._densest_prose(
                (self.chars - self.link_chars) * ~in_boilerplate
            )
            & ~in_marked_article,
            "in_headline": self.forest.passed_down(self.tags == "h1"),
            "link_share": content_link_chars / np.maximum(content_chars, 1),
            "log_length": np.log1p(subtree_chars / 40).clip(max=3),
        }
        return (
            np.stack([features[name] for name in PRIOR_WEIGHTS], axis=1)
            * (subtree_chars > 0)[:, None]
        )

    def _densest_prose(self, prose_chars: np.ndarray) -> np.ndarray:
        """Return a mask for nodes in each page's container group with the most prose in its own paragraphs.

        Siblings with the same tag and ``names`` form one group. A headline multiplies its score by ``HEADLINE_BONUS``.
        """
        parents = self.forest.parents
        leaves = np.flatnonzero(prose_chars)
        group_ids_by_key = {}
        group_keys = zip(self.pages, parents, self.tags, self.names)
        group_ids = np.array(
            [
                group_ids_by_key.setdefault(key, len(group_ids_by_key))
                for key in group_keys
            ]
        )
        # Parents precede their children, so the nearest enclosing container has the highest index.
        containers = self.forest.passed_down(
            np.isin(self.tags, CONTAINER_TAGS) * np.arange(len(parents))
        )
        leaf_group_ids = group_ids[containers[leaves]]
        has_headline = (
            np.bincount(
                leaf_group_ids,
                self.tags[parents[leaves]] == "h1",
                len(group_ids_by_key),
            )
            > 0
        )
        group_prose_chars = np.bincount(
            leaf_group_ids, prose_chars[leaves], len(group_ids_by_key)
        )
        scores = (group_prose_chars * np.where(has_headline, HEADLINE_BONUS, 1))[
            group_ids
        ]
        return self.forest.passed_down(
            (scores > 0)
            & (scores == np.maximum.reduceat(scores, self.roots)[self.pages])
        )

    def _of_page(self, values: np.ndarray) -> np.ndarray:
        return values[self.roots][self.pages]

    def _anywhere_on_page(self, mask: np.ndarray) -> np.ndarray:
        return np.logical_or.reduceat(mask, self.roots)[self.pages]
