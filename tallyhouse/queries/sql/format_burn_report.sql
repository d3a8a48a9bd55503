-- uses: burn_report
SELECT book_id,
       if(burn < 0, '-', '') || if(abs(burn) >= 100000, '#####.##', ltrim(abs(burn)::VARCHAR, '0')) AS burn_text,
       if(months < 0, '-', '') || if(abs(months) >= 10, '#.#', ltrim(abs(months)::VARCHAR, '0')) AS months_text,
       drop_dead::VARCHAR AS drop_dead_text
FROM burn_report
