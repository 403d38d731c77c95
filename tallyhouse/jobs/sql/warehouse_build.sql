-- uses: model_totals
SELECT model, layer, row_count, amount_total FROM model_totals
