"""DuckDB SQL equivalents of the queries in :mod:`fakesift.queries.text`."""

from fakesift.functions.signals import KEYWORDS

CATEGORY = "coalesce(commercial_type_name4, '__MISSING__')"
_LEMMAS = "(SELECT token, arg_min(lemma, parse_rank) AS lemma FROM word_parses GROUP BY token)"
_STOP_WORDS = "(SELECT word FROM stop_words)"


def _words(text: str) -> str:
    # Unicode lower-cases İ to i and a combining dot, which ends the word. DuckDB drops the dot.
    return f"regexp_extract_all(lower(replace(coalesce({text}, ''), 'İ', 'i ')), '[a-zа-яё0-9]+')"


def _strip_tags(text: str) -> str:
    return f"regexp_replace(coalesce({text}, ''), '<[^>]+>', ' ', 'g')"


def _strip_markup(text: str) -> str:
    return f"regexp_replace({_strip_tags(text)}, '&[a-zA-Z0-9#]+;', ' ', 'g')"


def _map_cyrillic_to_ascii(text: str) -> str:
    # DuckDB measures edit distance in bytes.
    return f"translate({text}, 'абвгдеёжзийклмнопрстуфхцчшщъыьэюя', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ!#$%&()')"


def normalize_name(name: str) -> str:
    """Return SQL that normalizes a name to lowercase, space-separated words."""
    return f"coalesce(array_to_string({_words(name)}, ' '), '')"


def clean_text(text: str) -> str:
    """Return SQL that removes markup and stop words from ``text`` and lemmatizes it."""
    return f"""(
        SELECT coalesce(string_agg(coalesce(lemma, token), ' ' ORDER BY place), '')
        FROM unnest({_words(_strip_markup(text))}) WITH ORDINALITY AS words(token, place)
        LEFT JOIN {_LEMMAS} USING (token)
        WHERE token NOT IN {_STOP_WORDS})"""


def flags(description: str) -> str:
    """Return the SQL select list of keyword flags for a cleaned description."""
    return ", ".join(
        f"contains({description}, '{word}')::INT AS {flag}"
        for flag, word in KEYWORDS.items()
    )


def score_brand_match(brand: str, name: str) -> str:
    """Return SQL that scores how well a cleaned name matches a cleaned brand."""
    is_fuzzy_match = f"word != '' AND levenshtein({_map_cyrillic_to_ascii(brand)}, {_map_cyrillic_to_ascii('word')}) <= 2"
    return f"""CASE
        WHEN {brand} = '' THEN -1
        WHEN contains({name}, {brand}) THEN 1
        WHEN len([word FOR word IN string_split({name}, ' ') IF {is_fuzzy_match}]) > 0 THEN 0.5
        ELSE 0 END::DOUBLE"""


FILLED_BRAND = normalize_name("coalesce(brand_name, '__MISSING__')")

NORMALIZED_BRANDS = (
    f"SELECT id, {normalize_name('brand_name')} AS brand_clean FROM train_listings"
)

PLAIN_DESCRIPTIONS = f"""
    SELECT id, {_strip_markup("description")} AS plain_text,
        len(regexp_extract_all(coalesce(description, ''), '<[^>]+>'))::INT AS n_tags,
        len(regexp_extract_all({_strip_tags("description")}, '&[a-zA-Z0-9#]+;'))::INT AS n_entities
    FROM train_listings"""

WORDS_WITHOUT_STOP_WORDS = f"""
    WITH split AS (
        SELECT id, {_words(_strip_markup("description"))} AS every_word,
            (SELECT coalesce(list(word), []) FROM stop_words) AS listed
        FROM train_listings)
    SELECT id, [word FOR word IN every_word IF NOT list_contains(listed, word)] AS words,
        (len(every_word) - len(words))::INT AS n_dropped
    FROM split"""

CORPUS_LEMMAS = f"""
    WITH words AS (
        SELECT id, unnest({_words(_strip_markup("name_rus"))} || {_words(_strip_markup("description"))}) AS token
        FROM train_listings)
    SELECT token, coalesce(found.lemma, token) AS lemma, found.lemma IS NOT NULL AS in_dictionary,
        count(*) AS occurrences, count(DISTINCT id) AS n_listings
    FROM words LEFT JOIN {_LEMMAS} found USING (token)
    WHERE token NOT IN {_STOP_WORDS}
    GROUP BY token, found.lemma"""

PARSES_BY_SUFFIX = f"""
    WITH tokens AS (
        SELECT DISTINCT unnest({_words(_strip_markup("text"))}) AS token
        FROM (SELECT unnest([name_rus, description]) AS text FROM train_listings
              UNION ALL SELECT unnest([name_rus, description]) FROM test_listings)),
    fits AS (
        SELECT token, token[: length(token) - length(ending)] || replacement AS base,
            row_number() OVER (PARTITION BY token ORDER BY -length(ending), frequency DESC NULLS LAST, base) AS place
        FROM tokens LEFT JOIN suffix_rules ON ends_with(token, ending) AND length(token) - length(ending) >= min_stem
        WHERE token NOT IN {_STOP_WORDS})
    SELECT token, (row_number() OVER (PARTITION BY token ORDER BY min(place)) - 1)::INT AS parse_rank,
        coalesce(base, token) AS lemma, base IS NOT NULL AS by_rule
    FROM fits GROUP BY token, base"""

CLEANED_TEXTS = f"""
    SELECT id, {clean_text("name_rus")} AS name_clean, {clean_text("description")} AS description_clean
    FROM train_listings"""

KEYWORD_FLAGS = f"SELECT id, {flags('description_clean')} FROM ({CLEANED_TEXTS})"

BRAND_MATCHES = f"""
    SELECT *, {score_brand_match("brand_clean", "name_clean")} AS brand_in_name_score
    FROM (SELECT id, {FILLED_BRAND} AS brand_clean, {clean_text("name_rus")} AS name_clean FROM train_listings)"""

LOOKALIKE_BRANDS = f"""
    WITH brands AS (
        SELECT {normalize_name("brand_name")} AS brand, count(*) AS n_listings, sum(resolution)::BIGINT AS n_counterfeit
        FROM train_listings WHERE length(brand) >= 5 GROUP BY brand),
    spelt AS MATERIALIZED (SELECT *, {_map_cyrillic_to_ascii("brand")} AS letters FROM brands)
    SELECT rare.brand, rare.n_listings, rare.n_counterfeit, common.brand AS resembles,
        levenshtein(rare.letters, common.letters)::INT AS distance, common.n_listings AS resembles_listings
    FROM spelt rare JOIN spelt common ON common.n_listings > rare.n_listings
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY rare.brand ORDER BY resembles_listings DESC, distance, resembles) = 1"""

MODEL_TEXTS = f"""
    SELECT id, coalesce(nullif(description, ''), 'nan') || ' [SEP] ' || coalesce(nullif(name, ''), 'nan') AS model_text
    FROM (
        SELECT id, {clean_text("coalesce(description, '__MISSING__')")} AS description, {clean_text("name_rus")} AS name
        FROM train_listings)"""

_WORD_PIECES = f"""
    WITH RECURSIVE words AS (
        SELECT id, word, place
        FROM ({MODEL_TEXTS}), unnest(string_split(model_text, ' ')) WITH ORDINALITY AS split(word, place)),
    cuts(word, rest, pieces) AS (
        SELECT DISTINCT word, word, []::VARCHAR[] FROM words WHERE length(word) <= 100
        UNION ALL
        SELECT word, rest[max(taken) + 1:], list_append(pieces, arg_max(piece, taken))
        FROM (SELECT *, unnest(generate_series(1, length(rest))) AS taken FROM cuts)
        JOIN subword_vocab ON piece = IF(len(pieces) > 0, '##', '') || rest[:taken]
        GROUP BY word, rest, pieces)
    SELECT id, flatten(list(coalesce(pieces, ['[UNK]']) ORDER BY place)) AS pieces
    FROM words LEFT JOIN (FROM cuts WHERE rest = '') USING (word)
    GROUP BY id"""

_TOKENS = f"""
    SELECT id, place, token_id, embedding
    FROM (
        SELECT id, unnest(kept) AS piece, generate_subscripts(kept, 1) AS place
        FROM (SELECT id, ['[CLS]'] || pieces[:510] || ['[SEP]'] AS kept FROM ({_WORD_PIECES})))
    JOIN subword_vocab USING (piece)"""

TOKEN_SEQUENCES = f"""
    WITH sequences AS (
        SELECT id, list(token_id ORDER BY place) AS ids, count(*)::INT AS n_tokens,
            (SELECT token_id FROM subword_vocab WHERE piece = '[PAD]') AS padding
        FROM ({_TOKENS}) GROUP BY id)
    SELECT id, [coalesce(ids[place + 1], padding) FOR place IN range(512)] AS input_ids,
        [(place < n_tokens)::INT FOR place IN range(512)] AS attention_mask, n_tokens
    FROM sequences"""

TRUNCATION_BY_CATEGORY = f"""
    SELECT {CATEGORY} AS category, count(*) AS n_listings, count(*) FILTER (len(pieces) > 510) AS n_truncated,
        sum(len(pieces))::BIGINT AS n_pieces,
        sum(len([piece FOR piece IN pieces IF piece = '[UNK]']))::BIGINT AS n_unknown,
        sum(len(pieces[511:]))::BIGINT AS n_cut,
        avg((510 - len(pieces[:510])) / 512) AS padding_share
    FROM ({_WORD_PIECES}) JOIN train_listings USING (id)
    GROUP BY category"""

TEXT_VECTORS = f"""
    SELECT id, n_tokens, list(mean ORDER BY dimension) AS text_vector
    FROM (
        SELECT id, dimension, count(*)::INT AS n_tokens, avg(value::DOUBLE) AS mean
        FROM (SELECT id, unnest(embedding) AS value, generate_subscripts(embedding, 1) AS dimension FROM ({_TOKENS}))
        GROUP BY id, dimension)
    GROUP BY id, n_tokens"""

TFIDF_WEIGHTS = f"""
    SELECT id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
        tf * ln(((SELECT count(*) FROM train_listings) + 1) / (df + 1)) AS weight
    FROM (SELECT id, unnest(string_split(name_clean || ' ' || description_clean, ' ')) AS term FROM ({CLEANED_TEXTS}))
    WHERE term != ''
    GROUP BY id, term"""
