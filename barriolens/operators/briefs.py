"""Advisory briefs: answers to free-text questions about a local market, with statistics and citations.

Each question is parsed into *scopes*: a zone with an optional property type and price range. Listings are sorted
by price once per zone and type. Range statistics come from the running totals at the two price bounds, which avoids
a range join between listings and scopes, so the cost scales with listings plus questions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barriolens.functions import posts as post
from barriolens.functions.amounts import PriceBoundKeywords
from barriolens.functions.dates import Period
from barriolens.functions.listings import days_listed
from barriolens.functions.numbers import percent, ratio
from barriolens.functions.text import (
    normalize_name,
    has_text,
    normalize_label,
    collapse_whitespace,
    trimmed,
    strip_accents,
)
from barriolens.operators import intake
from barriolens.operators.joins import join_skew_aware, join_null_safe
from barriolens.operators.ordering import slice_in_order, sum_before, with_measures
from barriolens.operators.quantiles import histogram_quantiles
from barriolens.runtime import checkpoint, run_concurrently
from barriolens.schemas import AREA_KEY, MONEY

# Briefs also accept colloquial and unaccented price bound keywords.
LENIENT_CUES = PriceBoundKeywords(
    (
        *PriceBoundKeywords.lower,
        "minimo",
        "más de",
        "mas de",
        "arriba de",
        "no menos de",
    ),
    (
        *PriceBoundKeywords.upper,
        "maximo",
        "menos de",
        "no más de",
        "no mas de",
        "no arriba de",
        "presupuesto de",
    ),
    ("no", "ni", "nada", "nunca", "jamás", "jamas", "sin", "tampoco"),
)

WHOLE_MARKET = "market:the whole market"

SEGMENT = ("zone", "property_type")
SCOPE = (*SEGMENT, "min_price", "max_price")

_COMBINING_MARKS = r"\p{M}"
_HIGHEST_PRICE = f"{'9' * (MONEY.precision - MONEY.scale)}.{'9' * MONEY.scale}BD"


def advisory_briefs(
    questions: DataFrame, listings: DataFrame, posts: DataFrame, period: Period
) -> DataFrame:
    """Build one brief per zone and property type for each non-blank question.

    Questions are parsed as in ``intake.parse_questions``, except that matching is accent-insensitive and zones also
    include states and colonias outside the asker's municipality. Each brief states its scope and any parsing problems.
    Prices and ``mean_days`` on the market cover the scope's priced listings. Days-on-market quartiles cover its zone
    and type at any price. Sentiment and programmes cover the zone's posts in ``period``. ``citations`` links to the
    lowest-, median- and highest-priced listings, the latest post, and the latest post about each programme.
    """
    recent_posts = posts.filter(period.holds("published_at")).withColumnRenamed(
        "neighborhood", "colonia"
    )

    def compute_market_stats() -> DataFrame:
        areas = checkpoint(listings.groupBy(*AREA_KEY).count())
        scopes = checkpoint(_parse_scopes(questions, areas))
        segment_listings = checkpoint(_segment_listings(listings, areas, scopes))
        day_quartiles = histogram_quantiles(
            segment_listings,
            SEGMENT,
            "days",
            q1_days=0.25,
            median_days=0.5,
            q3_days=0.75,
        )
        with_prices = join_skew_aware(
            scopes,
            _price_stats(segment_listings, scopes),
            SCOPE,
            "left",
            salt="question_id",
        )
        return join_skew_aware(
            with_prices, day_quartiles, SEGMENT, "left", salt="question_id"
        )

    market_stats, community_stats = run_concurrently(
        posts.sparkSession,
        [compute_market_stats, lambda: _community_stats(recent_posts)],
    )
    array_defaults = {
        name: F.coalesce(name, F.array())
        for name in ("listing_urls", "programs", "program_urls")
    }
    citation_urls = F.concat("listing_urls", F.array("post_url"), "program_urls")
    return (
        join_skew_aware(
            market_stats, community_stats, ["zone"], "left", salt="question_id"
        )
        .fillna(0, ["listings", "posts"])
        .withColumns(array_defaults)
        .withColumns(
            {
                "citations": F.array_distinct(F.array_compact(citation_urls)),
                "brief": _brief_text(period),
            }
        )
        .drop("zone", "listing_urls", "post_url", "program_urls")
    )


def _key(name: Column | str) -> Column:
    return strip_accents(normalize_name(name))


def _enclosing_zones(state: Column, municipality: Column, colonia: Column) -> Column:
    """Return the zones containing a place, most specific first, omitting any with a null component."""
    return F.array_compact(
        F.array(
            F.concat(F.lit("colonia:"), colonia, F.lit(", "), municipality),
            F.concat(F.lit("colonia:"), colonia),
            F.concat(F.lit("municipality:"), municipality),
            F.concat(F.lit("state:"), state),
            F.lit(WHOLE_MARKET),
        )
    )


def _zones_by_area(areas: DataFrame) -> DataFrame:
    """Map distinct area spellings to their zones, so names are normalized once rather than per row."""
    zone_labels = _enclosing_zones(
        *(F.nullif(collapse_whitespace(level), F.lit("")) for level in AREA_KEY)
    )
    return areas.select(
        "*",
        F.inline(
            F.arrays_zip(
                _enclosing_zones(*map(_key, AREA_KEY)).alias("zone"),
                zone_labels.alias("label"),
            )
        ),
    )


def _parse_scopes(questions: DataFrame, areas: DataFrame) -> DataFrame:
    """Parse each question into one row per scope."""
    places = areas.select(*(_key(level).alias(level) for level in AREA_KEY))
    without_marks = F.regexp_replace("question", _COMBINING_MARKS, "")
    normalized = questions.withColumns(
        {"typed": F.col("question"), "question": without_marks}
    )
    with_places = intake.with_named_places(
        normalized, places, AREA_KEY, lambda token: strip_accents(F.lower(token))
    )
    local_zones = intake.explode_zones(
        with_places.withColumn("home", _key("asker_municipality")), places
    )

    # A named colonia outside all of the question's municipalities matches every colonia with that name.
    question_window = Window.partitionBy("question_id")
    unmatched_colonias = F.array_except(
        "named_colonia", F.collect_set("colonia").over(question_window)
    )
    states = F.when(
        F.size(F.concat("named_colonia", "named_municipality")) == 0,
        F.col("named_state"),
    )
    extra_zones = F.concat(
        F.transform(unmatched_colonias, lambda name: F.concat(F.lit("colonia:"), name)),
        F.transform(
            F.coalesce(states, F.array()), lambda name: F.concat(F.lit("state:"), name)
        ),
    )
    narrowest_zone = F.slice(
        _enclosing_zones(F.lit(None), F.col("municipality"), F.col("colonia")), 1, 1
    )
    is_found = F.col("place_found") | (F.size("elsewhere") > 0)
    selected_zones = F.when(
        F.col("place_found") | ~is_found, F.concat(narrowest_zone, "elsewhere")
    ).otherwise(F.col("elsewhere"))
    question_zones = local_zones.withColumn("elsewhere", extra_zones).select(
        "question_id",
        "question",
        "typed",
        is_found.alias("place_found"),
        F.explode(selected_zones).alias("zone"),
    )

    most_common_label = F.min(F.struct(-F.col("count"), "label"))["label"].alias(
        "label"
    )
    labelled = join_skew_aware(
        question_zones,
        _zones_by_area(areas).groupBy("zone").agg(most_common_label),
        ["zone"],
        "left",
        salt="question_id",
    )
    label = F.coalesce("label", F.lit(WHOLE_MARKET))
    return intake.with_search_criteria(labelled.distinct(), LENIENT_CUES).select(
        "question_id",
        F.col("typed").alias("question"),
        F.when(F.col("label").isNull(), WHOLE_MARKET)
        .otherwise(F.col("zone"))
        .alias("zone"),
        F.substring_index(label, ":", 1).alias("zone_level"),
        F.split(label, ":", 2)[1].alias("zone_name"),
        "place_found",
        "property_type",
        "min_price",
        "max_price",
        "price_unclear",
    )


def _segment_listings(
    listings: DataFrame, areas: DataFrame, scopes: DataFrame
) -> DataFrame:
    """Return the priced listings for each requested zone and type. A listing belongs to at most ten segments."""
    requested_segments = join_skew_aware(
        _zones_by_area(areas),
        scopes.select(*SEGMENT).distinct(),
        ["zone"],
        salt="colonia",
    )
    priced_listings = listings.filter("price > 0").select(
        *AREA_KEY,
        F.explode(
            F.array_distinct(F.array(normalize_label("property_type"), F.lit(None)))
        ).alias("property_type"),
        "id",
        "price",
        days_listed().alias("days"),
        F.when(has_text("source_url"), F.col("source_url")).alias("url"),
    )
    return join_skew_aware(
        priced_listings,
        requested_segments.select(*AREA_KEY, *SEGMENT),
        [*AREA_KEY, "property_type"],
        salt="id",
    ).drop(*AREA_KEY)


def _price_stats(segment_listings: DataFrame, scopes: DataFrame) -> DataFrame:
    """Compute statistics for each scope with listings, using running totals over its segment ordered by price."""
    bounds = (
        scopes.select(*SCOPE)
        .distinct()
        .selectExpr(
            "*",
            f"stack(2, coalesce(min_price, 0), -1, coalesce(max_price, {_HIGHEST_PRICE}), 1) AS (price, side)",
        )
    )
    listings_and_bounds = segment_listings.withColumn("side", F.lit(0)).unionByName(
        bounds, allowMissingColumns=True
    )
    running_totals = checkpoint(
        with_measures(
            slice_in_order(
                listings_and_bounds,
                SEGMENT,
                ["price", "side", "id", "min_price", "max_price"],
            ),
            SEGMENT,
            rank=sum_before(F.col("id").isNotNull().cast("int")),
            dated=sum_before(F.col("days").isNotNull().cast("int")),
            day_total=sum_before("days"),
        )
    )
    side = F.col("side")
    range_stats = (
        running_totals.filter(side != 0)
        .groupBy(*SCOPE)
        .agg(
            F.min("rank").alias("first"),
            F.sum(side * F.col("rank")).alias("listings"),
            ratio(F.sum(side * F.col("day_total")), F.sum(side * F.col("dated"))).alias(
                "mean_days"
            ),
        )
        .filter("listings > 0")
    )
    ranks_sql = "array(first, first + (listings - 1) div 2, first + listings div 2, first + listings - 1)"
    target_ranks = range_stats.selectExpr("*", f"explode({ranks_sql}) AS rank")
    return (
        join_null_safe(
            target_ranks,
            running_totals.filter(side == 0).select(*SEGMENT, "rank", "price", "url"),
            [*SEGMENT, "rank"],
        )
        .groupBy(*SCOPE, "listings", "mean_days")
        .agg(F.expr("sort_array(collect_list(struct(rank, price, url))) AS marks"))
        .selectExpr(
            *SCOPE,
            "listings",
            "marks[0].price AS lowest_price",
            "double(marks[1].price + marks[2].price) / 2 AS median_price",
            "marks[3].price AS highest_price",
            "mean_days",
            "marks.url AS listing_urls",
        )
    )


def _community_stats(posts: DataFrame) -> DataFrame:
    latest_url = F.max_by(
        "source_url", F.when(has_text("source_url"), F.struct("published_at", "id"))
    )
    area_zones = _zones_by_area(posts.select(*AREA_KEY).distinct()).drop("label")
    zone_posts = join_skew_aware(posts, area_zones, AREA_KEY, salt="id")
    sentiment_stats = zone_posts.groupBy("zone").agg(
        F.count("*").alias("posts"),
        percent(F.sum(post.polarity()), F.count("*")).alias("net_sentiment"),
        latest_url.alias("post_url"),
    )
    programs = (
        zone_posts.withColumn(
            "program", F.explode(F.array_distinct("housing_program_references"))
        )
        .filter(has_text("program"))
        .groupBy("zone", trimmed("program").alias("program"))
        .agg((-F.count("*")).alias("rarity"), latest_url.alias("url"))
        .groupBy("zone")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(rarity, program, url))) AS mentioned"
            )
        )
        .selectExpr(
            "zone", "mentioned.program AS programs", "mentioned.url AS program_urls"
        )
    )
    return checkpoint(sentiment_stats.join(programs, "zone", "left"))


def _brief_text(period: Period) -> Column:
    def format_metrics(template: str, *columns: str) -> Column:
        """Fill the template with formatted numeric columns; return null if the first is null."""
        formatted_values = (
            F.expr(f"format_number({name}, '#,##0.##')") for name in columns
        )
        return F.when(
            F.col(columns[0]).isNotNull(), F.format_string(template, *formatted_values)
        )

    scope_text = F.concat_ws(
        ", ",
        "zone_name",
        F.coalesce("property_type", F.lit("all types")),
        format_metrics("from $%s", "min_price"),
        format_metrics("up to $%s", "max_price"),
    )
    price_text = format_metrics(
        "$%s to $%s, median $%s, among %s listed.",
        "lowest_price",
        "highest_price",
        "median_price",
        "listings",
    )
    sentiment_text = F.format_string(
        "Net sentiment is %+.0f over %d recent posts.", "net_sentiment", "posts"
    )
    return F.concat_ws(
        " ",
        F.when(
            ~F.col("place_found"),
            "The question names no place that has listings, so a default is used.",
        ),
        F.when(
            F.col("price_unclear"),
            "The prices in the question were not all understood.",
        ),
        F.concat(scope_text, F.lit(":")),
        F.coalesce(price_text, F.lit("no matching listings.")),
        format_metrics(
            "They have been on the market for %s days on average.", "mean_days"
        ),
        format_metrics(
            "At any price the median is %s days, the middle half %s to %s.",
            "median_days",
            "q1_days",
            "q3_days",
        ),
        F.when(F.col("posts") > 0, sentiment_text).otherwise(
            f"No sentiment data for this zone in past {period.days} days."
        ),
        F.when(
            F.size("programs") > 0,
            F.format_string("Housing programmes: %s.", F.array_join("programs", ", ")),
        ),
    )
