-- uses: clean_applications
SELECT sk_id_curr,
       coalesce(ext_source_1, median(ext_source_1) OVER ()) AS ext_source_1,
       coalesce(ext_source_2, median(ext_source_2) OVER ()) AS ext_source_2,
       coalesce(ext_source_3, median(ext_source_3) OVER ()) AS ext_source_3,
       coalesce(cnt_fam_members, median(cnt_fam_members) OVER ()) AS cnt_fam_members,
       coalesce(amt_goods_price, median(amt_goods_price) OVER ()) AS amt_goods_price,
       amt_annuity, amt_income_total
FROM clean_applications
