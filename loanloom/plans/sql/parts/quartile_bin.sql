-- The number of inner `edges` below `value`.
CASE WHEN value IS NOT NULL AND len(edges) > 1
    THEN len([edge FOR edge IN edges[2:len(edges) - 1] IF edge < value])::INTEGER END
