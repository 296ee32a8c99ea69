"""Explicit schemas for all tables. No job relies on schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
FLAG = BooleanType()
COUNT = IntegerType()
ID = LongType()
TOTAL = LongType()
MONEY = DecimalType(18, 2)
AREA = DecimalType(12, 2)
DEGREES = DecimalType(10, 6)
DATE = DateType()
TIME = TimestampNTZType()
LIST = ArrayType(TEXT)

LISTING_FIELDS = {
    "listing_id": TEXT,
    "source_name": TEXT,
    "source_url": TEXT,
    "title": TEXT,
    "description": TEXT,
    "price": MONEY,
    "currency": TEXT,
    "property_type": TEXT,
    "bedrooms": COUNT,
    "bathrooms": COUNT,
    "parking_spaces": COUNT,
    "square_meters": AREA,
    "lot_meters": AREA,
    "state": TEXT,
    "municipality": TEXT,
    "colonia": TEXT,
    "address": TEXT,
    "latitude": DEGREES,
    "longitude": DEGREES,
    "listing_status": TEXT,
    "broker_name": TEXT,
    "broker_phone": TEXT,
    "created_at": TIME,
    "updated_at": TIME,
    "last_seen_at": TIME,
    "legal_status": TEXT,
}

POST_FIELDS = {
    "content_id": TEXT,
    "source_key": TEXT,
    "source_name": TEXT,
    "source_type": TEXT,
    "platform": TEXT,
    "content_type": TEXT,
    "title": TEXT,
    "content": TEXT,
    "author_display_name": TEXT,
    "published_at": TIME,
    "source_url": TEXT,
    "parent_url": TEXT,
    "discussion_id": TEXT,
    "comment_id": TEXT,
    "engagement_metrics": TEXT,
    "state": TEXT,
    "municipality": TEXT,
    "neighborhood": TEXT,
    "property_type": TEXT,
    "asking_price": MONEY,
    "rent_price": MONEY,
    "bedrooms": COUNT,
    "bathrooms": COUNT,
    "square_meters": AREA,
    "transaction_context": TEXT,
    "housing_program_references": LIST,
    "financing_references": LIST,
    "relevant_entities": LIST,
    "extracted_keywords": LIST,
    "language": TEXT,
    "sentiment": TEXT,
    "crawl_timestamp": TIME,
    "legal_status": TEXT,
}

SOURCE_FIELDS = {
    "source_key": TEXT,
    "source_name": TEXT,
    "source_type": TEXT,
    "platform": TEXT,
    "country": TEXT,
    "state": TEXT,
    "municipality": TEXT,
    "language": TEXT,
    "url": TEXT,
    "discovery_method": TEXT,
    "access_method": TEXT,
    "robots_policy": TEXT,
    "crawl_policy": TEXT,
    "crawl_frequency": TEXT,
    "enabled": FLAG,
    "content_types": LIST,
    "geographic_scope": LIST,
    "extraction_strategy": TEXT,
    "parser_adapter": TEXT,
    "deduplication_strategy": TEXT,
    "last_crawled_at": TIME,
    "last_success_at": TIME,
    "last_error": TEXT,
    "attribution_metadata": TEXT,
    "legal_basis": TEXT,
    "allowed_use": TEXT,
    "status": TEXT,
}

# Maximum length, in characters, allowed in these columns when loading listings and posts.
MAX_LENGTHS = {
    "listing_id": 255,
    "content_id": 255,
    "source_key": 255,
    "source_name": 255,
    "source_type": 100,
    "platform": 100,
    "content_type": 100,
    "author_display_name": 255,
    "discussion_id": 255,
    "comment_id": 255,
    "currency": 10,
    "property_type": 100,
    "state": 255,
    "municipality": 255,
    "colonia": 255,
    "neighborhood": 255,
    "listing_status": 50,
    "broker_name": 255,
    "broker_phone": 100,
    "language": 20,
    "sentiment": 50,
    "legal_status": 50,
}

LISTING_KEY = ("source_name", "listing_id")
POST_KEY = ("source_name", "content_id")
AREA_KEY = ("state", "municipality", "colonia")

# Listing review states. The first is the initial state of every listing.
REVIEW_STATES = ("new", "reviewed", "approved", "rejected", "archived")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Grouping key of a market view. Columns that the view does not group by are null.
MARKET_GROUP_SCHEMA = _build_schema(
    view_name=TEXT,
    source_name=TEXT,
    state=TEXT,
    municipality=TEXT,
    colonia=TEXT,
    property_type=TEXT,
    price_band=TEXT,
)

_URGENCY_ALERT_SCHEMA = _build_schema(
    sighting_id=ID,
    source_name=TEXT,
    listing_id=TEXT,
    alerted_at=TIME,
    keywords_matched=LIST,
    rule_type=TEXT,
    severity=TEXT,
)

TABLE_SCHEMAS = {
    "registry_files": _build_schema(file_no=ID, file_name=TEXT, body=TEXT),
    "raw_files": _build_schema(
        file_id=ID, delivery_id=ID, delivered_at=TIME, file_name=TEXT, body=TEXT
    ),
    "staged_files": _build_schema(
        file_id=ID, run_id=ID, staged_at=TIME, file_name=TEXT, body=TEXT
    ),
    "source_registry": _build_schema(**SOURCE_FIELDS, created_at=TIME, updated_at=TIME),
    "listings": _build_schema(id=ID, **LISTING_FIELDS),
    "community_content": _build_schema(id=ID, **POST_FIELDS, created_at=TIME),
    "listing_sightings": _build_schema(
        sighting_id=ID,
        source_name=TEXT,
        listing_id=TEXT,
        seen_at=TIME,
        arrived_at=TIME,
        title=TEXT,
        description=TEXT,
        price=MONEY,
        property_type=TEXT,
        square_meters=AREA,
        state=TEXT,
        municipality=TEXT,
        colonia=TEXT,
        listing_status=TEXT,
    ),
    "property_followups": _build_schema(
        id=ID,
        property_id=ID,
        note=TEXT,
        status=TEXT,
        next_follow_up=DATE,
        created_at=TIME,
    ),
    "monitoring_alerts": _build_schema(
        id=ID,
        keyword=TEXT,
        property_id=ID,
        source_name=TEXT,
        status=TEXT,
        notes=TEXT,
        created_at=TIME,
    ),
    "alliance_contacts": _build_schema(
        entry_id=ID,
        name=TEXT,
        role=TEXT,
        company=TEXT,
        phone=TEXT,
        email=TEXT,
        state=TEXT,
        notes=TEXT,
        created_at=TIME,
    ),
    "kpi_entries": _build_schema(
        metric_date=DATE,
        properties_added=COUNT,
        appointments=COUNT,
        notes=TEXT,
        created_at=TIME,
    ),
    "form_entries": _build_schema(
        entry_id=ID,
        form=TEXT,
        submitted_at=TIME,
        notes=TEXT,
        property_id=ID,
        status=TEXT,
        next_follow_up=DATE,
        contact_name=TEXT,
        contact_role=TEXT,
        company=TEXT,
        phone=TEXT,
        email=TEXT,
        contact_location=TEXT,
        metric_date=DATE,
        properties_added=COUNT,
        appointments=COUNT,
    ),
    # row_count reads as null from logs that were written without it.
    "export_history": _build_schema(
        id=ID,
        created_at=TIME,
        report_type=TEXT,
        format=TEXT,
        filename=TEXT,
        filters=TEXT,
        status=TEXT,
        row_count=TOTAL,
    ),
    "saved_searches": _build_schema(
        search_id=ID,
        user_id=ID,
        search_name=TEXT,
        municipality=TEXT,
        property_type=TEXT,
        min_price=MONEY,
        max_price=MONEY,
        keywords=LIST,
        price_drop_percent=COUNT,
        created_at=TIME,
    ),
    "broker_questions": _build_schema(
        question_id=ID, asked_at=TIME, question=TEXT, asker_municipality=TEXT
    ),
    "property_sales": _build_schema(
        sale_id=ID,
        property_id=ID,
        sold_at=TIME,
        sale_price=MONEY,
        buyer_name=TEXT,
        legal_status=TEXT,
    ),
    "competitor_subscriptions": _build_schema(
        subscription_id=ID,
        user_id=ID,
        municipality=TEXT,
        own_brokers=LIST,
        created_at=TIME,
    ),
    "alert_origins": _build_schema(id=ID, origin=TEXT),
    "handled_files": _build_schema(delivery_id=ID, file_id=ID, digest=TEXT),
    "loaded_listing_files": _build_schema(file_id=ID, staged_at=TIME, digest=TEXT),
    "watched_keywords": _build_schema(keyword=TEXT),
    "review_decisions": _build_schema(
        entry_id=ID, property_id=ID, review_status=TEXT, decided_at=TIME
    ),
    "review_history": _build_schema(
        property_id=ID,
        previous_status=TEXT,
        review_status=TEXT,
        changed_at=TIME,
        entry_id=ID,
    ),
    "export_audit": _build_schema(
        search_id=ID,
        user_id=ID,
        run_at=TIME,
        export_name=TEXT,
        filters=TEXT,
        row_count=TOTAL,
        format=TEXT,
        status=TEXT,
        expires_at=TIME,
    ),
    "listing_alerts": _build_schema(
        delivery_id=ID,
        user_id=ID,
        source_name=TEXT,
        listing_id=TEXT,
        rule_type=TEXT,
        severity=TEXT,
        search_id=ID,
        old_price=MONEY,
        price=MONEY,
        deliver_at=TIME,
        held_overnight=FLAG,
    ),
    "morning_digests": _build_schema(
        user_id=ID,
        deliver_at=TIME,
        alerts=TOTAL,
        new_listings=TOTAL,
        price_drops=TOTAL,
        urgent_sales=TOTAL,
    ),
    "urgency_alerts": _URGENCY_ALERT_SCHEMA,
    "suppressed_urgency_alerts": _URGENCY_ALERT_SCHEMA,
    "last_listing_prices": _build_schema(
        source_name=TEXT,
        listing_id=TEXT,
        seen_at=TIME,
        arrived_at=TIME,
        sighting_id=ID,
        price=MONEY,
        last_arrival=_build_schema(arrived_at=TIME, sighting_id=ID),
    ),
    "price_drop_alerts": _build_schema(
        user_id=ID,
        source_name=TEXT,
        listing_id=TEXT,
        alert_date=DATE,
        sighting_id=ID,
        search_id=ID,
        old_price=MONEY,
        new_price=MONEY,
        rule_type=TEXT,
        severity=TEXT,
    ),
    "daily_community_metrics": _build_schema(
        post_date=DATE,
        source_name=TEXT,
        posts=TOTAL,
        positive_posts=TOTAL,
        neutral_posts=TOTAL,
        negative_posts=TOTAL,
        net_sentiment=DoubleType(),
    ),
}
