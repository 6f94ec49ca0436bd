-- needs: stream_entities
, ct AS (SELECT PromoID, min(CampaignType) AS CampaignType FROM promo_campaigns GROUP BY PromoID)
SELECT ct.CampaignType, CAST(count(*) AS BIGINT) AS orders, CAST(sum(g.DiscountApplied) AS DECIMAL(20,2)) AS discount,
  CAST(sum(g.TotalAmount) AS DECIMAL(20,2)) AS revenue
FROM grain g LEFT JOIN ct ON ct.PromoID = g.PromoID WHERE g.PromoID IS NOT NULL GROUP BY ct.CampaignType
