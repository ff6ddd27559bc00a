-- The codes of each segment; the other 24 codes are potential loyalists.
SELECT rfm_code, CASE
    WHEN contains('445 454 455 544 545 554 555', rfm_code) THEN 'Champions'
    WHEN contains('335 344 345 354 355 435 444 543', rfm_code) THEN 'Loyal'
    WHEN contains('311 411 412 421 422 511 512', rfm_code) THEN 'New Customers'
    WHEN contains('313 314 315 413 414 415 424 425 513 514 515 521 522 523 524 525', rfm_code) THEN 'Promising'
    WHEN contains('324 325 334 343 434 443 534 535', rfm_code) THEN 'Need Attention'
    WHEN contains('213 221 231 241 251 312 321 331', rfm_code) THEN 'About To Sleep'
    WHEN contains(
        '124 125 133 134 135 142 143 145 152 153 224 225 234 235 242 243 244 245 252 253 254 255', rfm_code
    ) THEN 'At Risk'
    WHEN contains('113 114 115 144 154 155 214 215', rfm_code) THEN 'Can''t Lose Them'
    WHEN contains('122 123 132 211 212 222 223 232 233 322 332', rfm_code) THEN 'Hibernating Customers'
    WHEN contains('111 112 121 131 141 151', rfm_code) THEN 'Lost Customers'
    ELSE 'Potential Loyalist'
END AS segment
FROM (SELECT range::VARCHAR AS rfm_code FROM range(111, 556))
WHERE regexp_full_match(rfm_code, '[1-5]+')
