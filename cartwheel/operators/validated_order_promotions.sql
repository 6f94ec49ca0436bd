-- needs: feed_checks
SELECT file_name, line_no, OrderPromotionID, OrderID, PromotionID, DiscountApplied FROM c_order_promotions WHERE failed_check IS NULL
