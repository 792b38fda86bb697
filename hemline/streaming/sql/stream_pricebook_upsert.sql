-- uses: book_amounts
SELECT book, sku, amount, n_rows FROM book_amounts
