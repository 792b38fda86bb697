-- Counted moves with their units in one column per kind.
-- uses: counted_moves
SELECT
    *,
    if(kind = 'receipt', qty, 0) AS units_in,
    if(kind = 'sale', qty, 0) AS units_out,
    if(kind = 'return', qty, 0) AS units_back
FROM counted_moves
