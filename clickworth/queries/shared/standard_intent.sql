-- The intent of the column query.
if(({{has_brand_term}} OR {{brand_token_count}} >= 2) AND NOT {{has_negative_term}}, 'branded', {{worded_intent}})
